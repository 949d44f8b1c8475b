"""Prepare text for language model training: archive, extract, filter, deduplicate, mix, encode.

Operators take a DataFrame with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html`` for
web pages. Reporting operators read only the columns they name. Filtering operators return the
caller's columns unchanged, so extra columns never collide with internal column names.
"""
