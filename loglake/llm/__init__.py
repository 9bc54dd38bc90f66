"""Operators that prepare text for language models: language identification, de-duplication,
tokenization and token files, chat formatting, benchmark decontamination, vector search and
personal data. Nothing outside this package imports it."""
