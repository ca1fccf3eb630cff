"""Operators that turn raw text into training data for language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Every operator first selects the columns it
needs, which avoids name collisions with its internal columns, and treats null text as an empty string.
"""
