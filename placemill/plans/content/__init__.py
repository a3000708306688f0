"""Prompts for page content, and validation of the language model's answers."""
