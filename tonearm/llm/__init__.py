"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and encoding.

This subpackage is optional. It depends on the library's shared helpers, but the rest of the library does not import it.
"""
