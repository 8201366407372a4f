"""Removal of word passages that occur more than once, by grouping windows of a fixed number of words.

It works like ``suffix_dedup``, on words instead of bytes, and keeps no occurrence.  Texts aren't parsed into factors.
``repeats`` has the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteolake.llm.repeats import SpacedWords, remove_repeats


def remove_repeated_words(docs: DataFrame, length: int = 35, text: str = "text") -> DataFrame:
    """``docs`` without the words that lie in a passage of ``length`` words which occurs anywhere else too.

    No occurrence is kept.  ``text`` becomes the remaining words, joined by one space, as binary; ``n_units``
    counts the words, ``n_removed`` those removed in ``n_spans`` runs.  Null text has no words.
    """
    return remove_repeats(docs, SpacedWords, length, keep_first=False, text=text)
