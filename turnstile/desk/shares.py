"""Split runs of check-ins into per-pass allocations, the only sequential step of check-in."""

from collections import defaultdict, deque, namedtuple
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnstile.functions.passes import CHARGE_ORDER
from turnstile.operators.ordering import RANGE_BUCKET
from turnstile.operators.rows import union_all

# An input row: a run's check-ins from ``offset`` onward, or a candidate pass if ``run_id`` is null.
_Step = namedtuple(
    "_Step",
    "account slot run_id offset size last_entry "
    "pass_id type_id max_uses uses quota_id closable once_a_day entry_key entered",
)

# An allocation's decision and pass apply from its ``offset`` in the run up to the next allocation.
# ``last_entry`` is the entry key of the slot's latest admission before that offset.
_ALLOCATION_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "offset": pa.int64(),
        "last_entry": pa.int64(),
        "admitted": pa.bool_(),
        "pass_id": pa.int64(),
        "type_id": pa.int64(),
        "max_uses": pa.int32(),
        "uses": pa.int64(),
    }
)
_ALLOCATIONS_PER_BATCH = 10_000


def share_runs(
    runs: DataFrame, options: DataFrame, account: Sequence[str], slot: Sequence[str]
) -> DataFrame:
    """Allocate runs to passes. A null ``pass_id`` marks a run's remainder with no available pass."""
    return (
        union_all([options, runs])
        .repartition(*account)
        .sortWithinPartitions(
            *account, F.asc_nulls_first(RANGE_BUCKET), "run_start", *CHARGE_ORDER
        )
        .withColumns(
            {"account": F.concat_ws("/", *account), "slot": F.concat_ws("/", *slot)}
        )
        .select(*_Step._fields)
        .mapInArrow(_allocate_partition, from_arrow_schema(_ALLOCATION_SCHEMA))
    )


def _allocate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = (
        _Step(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    account_groups = (group for _, group in groupby(steps, attrgetter("account")))
    for allocations in batched(
        chain.from_iterable(map(_allocate_account, account_groups)),
        _ALLOCATIONS_PER_BATCH,
    ):
        yield pa.record_batch(list(zip(*allocations)), schema=_ALLOCATION_SCHEMA)


def _allocate_account(steps: Iterable[_Step]) -> Iterator[tuple]:
    """Yield one account's allocations. Expects candidate passes in charge order, then runs."""
    options_by_slot = defaultdict(deque)
    uses_by_quota = {}
    last_entry_by_slot = {}
    for step in steps:
        queue = options_by_slot[step.slot]
        if step.run_id is None:
            queue.append(step)
            uses_by_quota[step.quota_id] = step.uses
            continue
        offset = step.offset
        while offset < step.size:
            while (
                queue
                and queue[0].closable
                and uses_by_quota[queue[0].quota_id] == queue[0].max_uses
            ):
                queue.popleft()
            last_entry = last_entry_by_slot.get(step.slot, step.last_entry)
            if not queue:
                yield step.run_id, offset, last_entry, False, None, None, None, None
                break
            option, admit_count = queue[0], step.size - offset
            prior_uses = uses_by_quota[option.quota_id]
            if option.once_a_day:
                admit_count = (
                    0 if option.entered or option.entry_key == last_entry else 1
                )
            if option.max_uses is not None:
                admit_count = max(min(admit_count, option.max_uses - prior_uses), 0)
                uses_by_quota[option.quota_id] += admit_count
            pass_fields = option.pass_id, option.type_id, option.max_uses, prior_uses
            yield step.run_id, offset, last_entry, admit_count > 0, *pass_fields
            if not admit_count:
                break
            last_entry_by_slot[step.slot] = option.entry_key
            offset += admit_count
