"""Fetching within a shared request limit, against a made-up service that counts requests over all tasks."""

from __future__ import annotations

import fcntl
import time

import pytest

from meteolake.sources.budget import shares

WINDOW = 0.4


def test_shares():
    assert shares(5, [9, 9]) == [3, 2] and shares(5, [1, 9, 0]) == [1, 4, 0]
    assert shares(2, [1, 1, 1]) == [1, 1, 0] and shares(9, [1, 2]) == [1, 2] and shares(3, []) == []
