"""Multi-hop all-to-all exchange of packed entries that avoids one message per sender-recipient pair.

Addresses are treated as two-digit numbers in base ``fan_out``, with more digits for very large exchanges. A sender
writes one message per distinct last digit of its recipients. A *relay* merges the messages of senders that differ only
in their last digit, and writes one message per value of the next recipient digit. This keeps messages large and the
message count per task small at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vouchmark.llm.arrays import run_start_mask
from vouchmark.llm.packed_columns import pack, unpack

# Maximum address radix. Two digits then cover about a quarter of a million endpoints.
MAX_FAN_OUT = 512

# (next-hop address, payload)
Message = tuple[int, bytes]


@dataclass(frozen=True)
class Router:
    """Routes entries between about ``parties`` senders and as many recipients, addressed by non-negative integers."""

    parties: int

    @property
    def hops(self) -> int:
        return max(2, math.ceil(math.log(self.parties, MAX_FAN_OUT)))

    @property
    def fan_out(self) -> int:
        return math.ceil(self.parties ** (1 / self.hops))

    def send(
        self, sender: int, recipients: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Message]:
        """Build the first-hop messages. Each entry has a recipient and one value in every column."""
        return self._forward(
            [recipients, np.broadcast_to(sender, len(recipients)), *columns], hop=1
        )

    def relay(self, payloads: Iterable[pa.Scalar], hop: int) -> Iterator[Message]:
        """Build the messages for ``hop`` (2 or later) from the payloads one relay received on the previous hop."""
        return self._forward(_concat_payloads(payloads), hop)

    def receive(self, payloads: Iterable[pa.Scalar]) -> list[np.ndarray]:
        """Return the senders and value columns of one recipient's entries, ordered by sender and then by send order."""
        columns = _concat_payloads(payloads)[1:]
        order = np.argsort(columns[0], kind="stable")
        return [columns.pop(0)[order] for _ in range(len(columns))]

    def _forward(self, columns: Sequence[np.ndarray], hop: int) -> Iterator[Message]:
        next_hops, modulus = columns[0], self.fan_out**hop
        if hop < self.hops:
            next_hops = (
                next_hops % modulus
                + int(columns[1][0]) % self.fan_out**self.hops // modulus * modulus
            )
        order = np.argsort(next_hops, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(next_hops[order]))[1:]
        ):
            yield int(next_hops[indices[0]]), pack(
                [column[indices] for column in columns]
            )


def _concat_payloads(payloads: Iterable[pa.Scalar]) -> list[np.ndarray]:
    """Unpack and concatenate payloads, freeing each column's inputs in turn to avoid holding all entries twice."""
    messages = list(map(unpack, payloads))
    return [
        np.concatenate([columns.pop(0) for columns in messages])
        for _ in range(len(messages[0]))
    ]
