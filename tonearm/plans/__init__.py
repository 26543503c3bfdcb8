"""Catalogue analyses written as DataFrame-to-DataFrame transformations, independent of file paths."""
