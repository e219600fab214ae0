"""Preparation of training text: language, duplicates, benchmark leaks, personal data, quality, licences, tokens.

Each module holds one operation on a table of documents (``doc_id``, ``text`` and
any other columns). ``queries`` applies them to the tables of a folder.
"""
