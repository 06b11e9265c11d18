"""Operators that turn raw text, web pages and chats into language-model training data.

Nothing else in the library depends on this subpackage.
"""
