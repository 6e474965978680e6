"""Preparation of text, chat and vector tables for language-model training."""
