"""Batch inference: send every prompt to a chat model and keep the replies.

The model is reached through a client object that the caller supplies as a factory; the
factory runs once per partition on the executors (connections are not shipped from the
driver), and the client answers a whole Arrow batch of prompts at a time. A reply may come
whole (a string) or in pieces (a list of strings), as streaming chat APIs deliver it.

Replies cost money and are not deterministic, so they are written to a table before anything
reads them twice: a recomputed partition would otherwise ask again. A call that fails costs only
its own prompts their replies; the error is recorded beside them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.sources.tables import ship_package

MAX_REPLY_TOKENS = 256

REPLY_SCHEMA = "request_id bigint, reply string, chunks array<string>, error string"


class ChatClient(Protocol):
    def complete(self, batch: pd.DataFrame, max_tokens: int) -> list:
        """One reply per row of ``batch`` (columns system_message, prompt, ...): a string,
        a list of string pieces, or None when no reply came."""


class RecordedReplies:
    """A client that answers each prompt with the reply recorded for its message.

    For offline runs, tests and cost control: replays the ``recorded_reply`` column.
    """

    def complete(self, batch: pd.DataFrame, max_tokens: int) -> list:
        return list(batch["recorded_reply"])


def _ask(client: ChatClient, batch: pd.DataFrame, max_tokens: int) -> tuple[list, list]:
    """Replies and errors of a batch. If the call fails, each prompt is asked by itself."""
    try:
        return list(client.complete(batch, max_tokens)), [None] * len(batch)
    except Exception as failure:  # whatever the client raises: one prompt must not end the job
        if len(batch) == 1:
            return [None], [f"{type(failure).__name__}: {failure}"]
    single = [_ask(client, batch.iloc[i:i + 1], max_tokens) for i in range(len(batch))]
    return [r[0] for r, _ in single], [e[0] for _, e in single]


def complete_prompts(prompts: DataFrame, client_factory: Callable[[], ChatClient],
                     max_tokens: int = MAX_REPLY_TOKENS) -> DataFrame:
    """(request_id, reply, chunks, error): a whole reply in ``reply`` or its pieces in ``chunks``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            answers, errors = _ask(client, batch, max_tokens)
            whole = [a if isinstance(a, str) else None for a in answers]
            pieces = [list(a) if isinstance(a, (list, tuple)) else None for a in answers]
            yield pd.DataFrame({"request_id": batch["request_id"], "reply": whole, "chunks": pieces, "error": errors})

    ship_package(prompts.sparkSession)
    return prompts.mapInPandas(run, REPLY_SCHEMA)


def replies_as_text(completed: DataFrame) -> DataFrame:
    """(request_id, reply_text): a chunked reply joined in order; a whole one as it is."""
    return completed.select(
        "request_id", F.coalesce(F.col("reply"), F.array_join(F.col("chunks"), "")).alias("reply_text"))
