"""Operators and jobs that prepare large text corpora for training language models.

Each module holds one operator with its own general interface and, beside it, the job that
applies it to a whole ``documents`` table ``(doc_id, text, lang, source, n_chars)``.
"""
