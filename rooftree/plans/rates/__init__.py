"""Mortgage rates scraped from web pages: extraction, history and comparisons."""
