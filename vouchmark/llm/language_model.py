"""Document scoring with a hierarchical Pitman-Yor bigram model trained on the full corpus (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant for the words that follow it. These share one
parent, the root, whose base distribution is uniform over the vocabulary plus one unknown word. No part of the model is
broadcast or collected. Bigram counts are stored once, in shards, and per-word totals are stored in separate partitions
called *ledgers*. In each Gibbs sweep:

1. each shard resamples the seating of its bigrams given the previous sweep's totals, and sends its new per-word sums;
2. each ledger aggregates those sums, resamples the seating of its words in the root, and sends back the totals.

All seatings are therefore resampled in parallel against slightly stale totals, as is usual in distributed Gibbs
sampling. Finally, each shard sends each chunk of texts the scores of that chunk's bigrams. All messages are routed
through relays, and every step is checkpointed, so losing an executor only requires recomputing part of one step.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from vouchmark.llm.bigram_shards import plan_shard_layout
from vouchmark.llm.corpus import clean_text
from vouchmark.llm.gibbs_tasks import RECORD_SCHEMA, CorpusStats, GibbsTasks, RecordKind
from vouchmark.llm.seating import PitmanYorConfig
from vouchmark.operators.reshape import union_all
from vouchmark.session import unless_set
from vouchmark.sources.files import Location
from vouchmark.workspace import materialize, new_scratch_folder

_SPARK_RECORD_SCHEMA = from_arrow_schema(RECORD_SCHEMA)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# No step reads an earlier step's shuffle files, so they can be deleted as soon as the step is checkpointed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Records are large and already compressed.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    config: PitmanYorConfig = PitmanYorConfig(),
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Train on the rows that aren't ``held_out`` and score all rows. Tokens are lowercase words plus an end token.

    Returns ``doc_id, held_out, n_tokens``, the number of those tokens seen in training (``n_known``), the total
    ``train_tokens``, the text's log10 probability under an add-one unigram model (``base_score``) and under this model
    (``score``), and its ``perplexity``. Texts are never truncated, and a null or empty text has only the end token.
    Duplicate rows are counted and returned separately, other columns are ignored, and empty input gives empty output.
    With no training data, every token is the unknown word and has probability 1. The sampled seating is independent of
    partitioning and of ``shard_tokens``, which bounds per-task memory.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        col("doc_id").cast("long"),
        is_held_out.alias("held_out"),
        clean_text().alias("text"),
    )
    tasks = GibbsTasks(
        config,
        docs.sparkSession.sparkContext.broadcast(
            plan_shard_layout(texts, shard_tokens)
        ),
    )
    with unless_set(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        chunks = _StepResult(texts.mapInArrow(tasks.deal, _SPARK_RECORD_SCHEMA))
        bigrams = _deliver_messages(tasks, chunks)
        shards = _StepResult(
            _apply_per_group([bigrams[RecordKind.MAIL]], tasks.shards, tasks.open_shard)
        )
        bigrams.discard()
        bigram_scores = _deliver_messages(
            tasks, _run_gibbs_sampling(tasks, config, shards)
        )
        inputs = [chunks[RecordKind.ROSTER], bigram_scores[RecordKind.MAIL]]
        scores = materialize(
            _apply_per_group(
                inputs,
                tasks.shards,
                tasks.score_chunk,
                bigram_scores.corpus,
                columns=_SCORES_SCHEMA,
            )
        )
    chunks.discard()
    bigram_scores.discard()
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


class _StepResult:
    """One step's output records, checkpointed to Parquet by kind, and the ``corpus`` statistics after that step."""

    def __init__(
        self, records: DataFrame, corpus_stats: CorpusStats | None = None
    ) -> None:
        self._spark = records.sparkSession
        self.corpus = corpus_stats
        self._folder, _ = new_scratch_folder(self._spark)
        records.write.partitionBy("kind").options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            self._folder
        )

    @classmethod
    def of_ledgers(cls, records: DataFrame) -> _StepResult:
        step = cls(records)
        sum_exprs = (
            zeroifnull(F.sum(col("sums")[i])) for i in range(len(CorpusStats._fields))
        )
        step.corpus = CorpusStats(*step[RecordKind.SUMS].agg(*sum_exprs).first())
        return step

    def __getitem__(self, kind: RecordKind) -> DataFrame:
        return (
            self._spark.read.schema(_SPARK_RECORD_SCHEMA)
            .parquet(self._folder)
            .where(col("kind") == int(kind))
        )

    def discard(self, kind: RecordKind | None = None) -> None:
        """Delete all checkpointed records, or only those of the given kind."""
        Location(
            self._spark,
            self._folder if kind is None else f"{self._folder}/kind={int(kind)}",
        ).remove()


def _run_gibbs_sampling(
    tasks: GibbsTasks, config: PitmanYorConfig, shards: _StepResult
) -> _StepResult:
    seatings = [shards]
    totals = [
        _StepResult.of_ledgers(
            _apply_per_group(
                [_route_messages(tasks, shards)], tasks.ledgers, tasks.open_ledger
            )
        )
    ]
    for sweep in range(1, config.burn_in + config.samples + 1):
        corpus_stats = totals[-1].corpus
        inputs = [
            shards[RecordKind.DISHES],
            seatings[-1][RecordKind.SEATING],
            _route_messages(tasks, totals[-1]),
        ]
        seatings.append(
            _StepResult(
                _apply_per_group(
                    inputs, tasks.shards, tasks.reseat_shard, sweep, corpus_stats
                )
            )
        )
        inputs = [totals[0][RecordKind.WORDS], _route_messages(tasks, seatings[-1])]
        totals.append(
            _StepResult.of_ledgers(
                _apply_per_group(
                    inputs, tasks.ledgers, tasks.reseat_ledger, sweep, corpus_stats
                )
            )
        )
    for step in seatings + totals[: -config.samples]:
        step.discard(RecordKind.MAIL)
    shards.discard(RecordKind.DISHES)

    sample_stats = {
        sweep: totals[sweep].corpus for sweep in range(config.burn_in + 1, len(totals))
    }
    sample_dfs = [
        df
        for sweep in sample_stats
        for df in (
            seatings[sweep][RecordKind.SEATING],
            _route_messages(tasks, totals[sweep]),
        )
    ]
    inputs = [shards[RecordKind.COUNTS], *sample_dfs]
    bigram_scores = _StepResult(
        _apply_per_group(inputs, tasks.shards, tasks.answer, sample_stats),
        totals[-1].corpus,
    )
    for step in seatings + totals:
        step.discard()
    return bigram_scores


def _route_messages(tasks: GibbsTasks, step: _StepResult) -> DataFrame:
    """Route a step's messages through the relay hops and return them keyed by final destination."""
    messages = step[RecordKind.MAIL]
    for hop in range(2, tasks.router.hops + 1):
        messages = _apply_per_group([messages], tasks.shards, tasks.relay, hop)
    return messages


def _deliver_messages(tasks: GibbsTasks, step: _StepResult) -> _StepResult:
    """Route per-bigram messages in a separate checkpointed step, so that fewer copies exist at once."""
    delivered = _StepResult(_route_messages(tasks, step), step.corpus)
    step.discard(RecordKind.MAIL)
    return delivered


def _apply_per_group(
    records: list[DataFrame],
    n_partitions: int,
    func: Callable[..., pa.Table],
    *args: object,
    columns: str = "",
) -> DataFrame:
    grouped = union_all(records).repartition(n_partitions, "station").groupBy("station")
    return grouped.applyInArrow(
        lambda group: func(group, *args), columns or _SPARK_RECORD_SCHEMA
    )
