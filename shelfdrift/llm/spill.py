"""Disk-backed arrays and queues for spilling within a single task."""

import io
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SpillContext:
    """The spill directory and the number of items to hold in memory at once.

    Spill files are anonymous and are deleted with their owner, so a failed task leaks no files and
    no other task can depend on them. If ``folder`` is None, all data stays in memory.
    """

    folder: str | None
    block: int = 1 << 15

    def array(self, size: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped to a temporary file if ``folder`` is set."""
        if self.folder is None:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        """Split ``size`` items into consecutive slices of at most one block each."""
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]


class SpillQueues:
    """Indexed queues backed by one file. Items are stored along the last axis of each array."""

    def __init__(self, scratch: SpillContext, num_queues: int) -> None:
        spill_dir = scratch.folder
        self._block = scratch.block
        self._file = (
            io.BytesIO() if spill_dir is None else tempfile.TemporaryFile(dir=spill_dir)
        )
        self._lanes = [deque() for _ in range(num_queues)]

    def close(self) -> None:
        """Close the backing file and release its disk space."""
        self._file.close()

    def append(self, queue_id: int, items: np.ndarray) -> None:
        """Append items to a queue."""
        self._lanes[queue_id].append(
            (self._file.seek(0, io.SEEK_END), items.shape, items.dtype)
        )
        self._file.write(np.ascontiguousarray(items))

    def drain(self, queue_id: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Drain a queue about one block at a time, including items appended during iteration."""
        pending = self._lanes[queue_id]
        while pending:
            chunks, count = [], 0
            while pending and count < self._block:
                items = self._read(*(pending.pop() if backwards else pending.popleft()))
                chunks.append(items[..., ::-1] if backwards else items)
                count += items.shape[-1]
            yield np.concatenate(chunks, axis=-1)

    def _read(self, offset: int, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        items = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(items)
        return items
