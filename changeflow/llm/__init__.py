"""Operators that prepare web text for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame with
its own parameters; ``jobs`` applies them to the stored tables.
"""
