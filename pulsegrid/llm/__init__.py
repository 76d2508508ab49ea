"""Operators that turn crawled documents, pages and chats into training data."""
