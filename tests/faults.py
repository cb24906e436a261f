"""File system fault injection for tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from plugbook.sources.folder import Folder


@contextmanager
def failing_rename(number: int, dies: bool = False) -> Iterator[None]:
    """Fail rename call `number` (zero-based) and expect the block to raise. If `dies`, all later renames fail too."""
    original_rename = Folder.rename
    call_counter = count()

    def faulty_rename(folder: Folder, name: str, new_name: str) -> None:
        call_index = next(call_counter)
        if call_index == number or (dies and call_index > number):
            raise OSError("made-up failure")
        original_rename(folder, name, new_name)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        OSError, match="made-up failure"
    ):
        monkeypatch.setattr(Folder, "rename", faulty_rename)
        yield
