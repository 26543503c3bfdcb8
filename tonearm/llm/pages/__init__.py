"""Main text extraction from web pages, using a linear-chain conditional random field over their leaf blocks."""
