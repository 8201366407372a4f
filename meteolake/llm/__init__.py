"""Preparation of text corpora for language-model training, as Spark jobs.

``bpe`` and ``token_counts`` tokenize, ``ngram_join``, ``suffix_dedup`` and ``factor_dedup``
find repeated text, ``decontaminate`` finds benchmark passages, ``quality`` scores text with a
language model, ``chat`` formats conversations, ``warc`` writes and reads web archives, and
``neighbours`` searches vectors, ``whitening`` decorrelates them, ``spelling`` groups variants of words, and
``quality_rules`` learns when to reject a text.  ``queries`` applies each to whole tables.
"""
