"""Operators that prepare text, chats, pages and vectors for training language models."""
