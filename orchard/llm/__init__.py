"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.  Tables follow one
layout: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""
