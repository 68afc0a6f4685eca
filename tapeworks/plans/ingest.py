"""Tape ingestion: one scan per tape feeds its census and its decoded tables.

Each ``ingest_*`` function takes a tape's record table
(``source_file, record_index, record``) and returns an :class:`Ingested`
bundle of lazily defined DataFrames:

* ``census``: one row per type key with ``key, count, segment, pct``;
* ``counts``: records per (``source_file``, ``key``), for audits;
* ``tables``: the decoded tables, named as they are published.

The scan is reduced to a narrow frame: type key, parent key candidates, and one
struct of decoded fields per output table. Callers that need several outputs pass
``keep``, which writes a frame under a name and reads it back. That frame and the
rows with inherited keys are then made once: the record bytes are read and decoded
once, and the census, the parents' positions and the tables come from a few columns
of written files, which survive a lost executor. Without ``keep``, each output scans
the records for what it needs. Only complete records are decoded; cut-short records
are counted under their first two bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.ebcdic import text_field
from tapeworks.operators.census import census_from_counts
from tapeworks.operators.hierarchy import DEFAULT_BLOCK_SIZE, Level, inherit_keys
from tapeworks.operators.layouts import Tape, with_record_text
from tapeworks.plans.tapes import LEASE_REGISTER, ORGANIZATION, PRODUCTION, WELLBORE

Keep = Callable[[DataFrame, str], DataFrame]

_HEAD = "__head"
PRODUCTION_LEASE_ONLY_TYPES = ("22", "23", "24")


class Lazy(Mapping):
    """A read-only mapping whose values are built on first access, then kept."""

    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        self._factories = dict(factories)
        self._values: dict[str, DataFrame] = {}

    def __getitem__(self, key: str) -> DataFrame:
        if key not in self._values:
            self._values[key] = self._factories[key]()
        return self._values[key]

    def __iter__(self):
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)


class Ingested:
    """Census, per-file type counts and decoded tables of one tape, built on demand.

    Only the frames a job touches are planned: asking for the root table does
    not build the hierarchy step, and the census is planned only when read.
    """

    def __init__(
        self,
        counts: DataFrame,
        segments: dict[str, str],
        tables: dict[str, Callable[[], DataFrame]],
        derived: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        self.counts = counts
        self._segments = segments
        self.tables = Lazy(tables)
        self.derived = Lazy(derived or {})

    @cached_property
    def census(self) -> DataFrame:
        return census_from_counts(self.counts, self._segments)


def _inherited(typed: DataFrame, types: tuple[str, ...], levels: list[Level], tables: list[str], positions: DataFrame, block_size: int, keep: Keep | None) -> Callable[[], DataFrame]:
    """A factory of the rows of these types with their parents' keys; they are made when first asked for."""

    @cache
    def build() -> DataFrame:
        rows = inherit_keys(
            typed.where(F.col("record_type").isin(*types)),
            levels,
            keep=["source_file", "record_index", "record_type"] + [_payload(t) for t in tables],
            block_size=block_size,
            positions=positions.select("source_file", "record_index"),
        )
        return keep(rows, "inherited") if keep else rows

    return build


def _payload(table: str) -> str:
    return f"__payload_{table}"


def _typed_frame(records: DataFrame, tape: Tape, keys: dict[str, tuple[int, int]], tables: list[str]) -> DataFrame:
    """The narrow per-record frame every output of a tape is derived from.

    Rows of the decoded types are turned into text once (up to the last text
    byte any layout reads); each output table's fields then form one
    ``named_struct`` payload, null on rows of other types and on cut-short
    records.
    """
    layouts = [tape.layouts[t] for t in tables]
    needed = sorted({layout.key for layout in layouts})
    # All keys are cut from one short text per record.
    head = max([tape.key_length, *[position + length - 1 for position, length in keys.values()]])
    front = text_field("record", 1, head).alias(_HEAD)
    typed = records.select("source_file", "record_index", "record", front)
    typed = typed.withColumn("record_type", F.substring(_HEAD, 1, tape.key_length))
    typed = with_record_text(typed, layouts, F.col("record_type").isin(*needed) if needed else F.lit(False))
    complete = f"length(record) = {tape.record_length}"
    payloads = [
        F.expr(f"CASE WHEN record_type = '{layout.key}' AND {complete} THEN {layout.struct_sql()} END").alias(
            _payload(table)
        )
        for table, layout in zip(tables, layouts)
    ]
    return typed.select(
        "source_file",
        "record_index",
        "record_type",
        *[F.substring(_HEAD, *place).alias(name) for name, place in keys.items()],
        *payloads,
    )


def _counts(typed: DataFrame) -> DataFrame:
    return typed.groupBy("source_file", F.col("record_type").alias("key")).agg(F.count(F.lit(1)).alias("count"))


def _unpack(df: DataFrame, tape: Tape, table: str, front: list[str]) -> DataFrame:
    """Rows that carry the table's payload, with its fields expanded and finished."""
    payload = _payload(table)
    return df.where(F.col(payload).isNotNull()).select(*front, *tape.layouts[table].unpacked(payload))


# Production tape -------------------------------------------------------------------------------


CYCLE_CARRIED = ("oil_allowable_cycle_bbls", "present_oil_status_bbl")


def production_levels(carry_cycle: bool = False) -> list[Level]:
    """Lease (type 01) over reporting month (type 02); a new lease clears the month.

    With ``carry_cycle``, the month level also hands down the cycle's
    allowable and status, and whether the cycle record was decoded, so a
    report can be paired with its own cycle without a join.
    """
    rtype = F.col("record_type")
    month = {"rpt_cycle_key_yymm": F.col("__own_month")}
    if carry_cycle:
        month["__cycle_decoded"] = F.col(_payload("cycle")).isNotNull()
        for name in CYCLE_CARRIED:
            month[f"__cycle_{name}"] = F.col(f"{_payload('cycle')}.{name}")
    return [
        Level(
            "lease",
            rtype == F.lit("01"),
            {"district_code": F.col("__own_district"), "lease_nbr": F.col("__own_lease")},
        ),
        Level("month", rtype == F.lit("02"), month),
    ]


# Position and length of the keys that a record may hand down.
PRODUCTION_KEYS = {"__own_district": (4, 2), "__own_lease": (6, 6), "__own_month": (3, 4)}
WELLBORE_KEYS = {"__own_api": (3, 8)}


def ingest_production(
    records: DataFrame,
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep: Keep | None = None,
) -> Ingested:
    """Decode the production tape: ``root``, ``cycle``, ``production``, ``prev_production``.

    Cycles inherit the lease; reports and previous reports inherit the lease
    and the month of the nearest preceding cycle after that lease's root.
    """
    tables = ["root", "cycle", "production", "prev_production"]
    typed = _typed_frame(records, PRODUCTION, PRODUCTION_KEYS, tables)
    if keep:
        typed = keep(typed, "decoded")
    counts = _counts(typed)

    stamped = _inherited(
        typed, ("01", "02", "03", "07"), production_levels(carry_cycle=True), tables[1:], typed if keep else records, block_size, keep
    )

    front = ["source_file", "record_index"]
    month = front + ["district_code", "lease_nbr", "rpt_cycle_key_yymm"]

    def paired() -> DataFrame:
        return stamped().where(
            F.col(_payload("production")).isNotNull()
            & F.col("__cycle_decoded")
            & F.col("district_code").isNotNull()
            & F.col("lease_nbr").isNotNull()
            & F.col("rpt_cycle_key_yymm").isNotNull()
        ).select(
            "source_file",
            "district_code",
            "lease_nbr",
            "rpt_cycle_key_yymm",
            *PRODUCTION.layouts["production"].unpacked(_payload("production")),
            *[F.col(f"__cycle_{name}").alias(name) for name in CYCLE_CARRIED],
        )

    ing = Ingested(
        counts,
        PRODUCTION.segments,
        {
            "root": lambda: _unpack(typed, PRODUCTION, "root", front),
            "cycle": lambda: _unpack(stamped(), PRODUCTION, "cycle", front + ["district_code", "lease_nbr"]),
            "production": lambda: _unpack(stamped(), PRODUCTION, "production", month),
            "prev_production": lambda: _unpack(stamped(), PRODUCTION, "prev_production", month),
        },
        {"paired": paired},
    )
    return ing


def stamp_production_records(records: DataFrame, *, block_size: int = DEFAULT_BLOCK_SIZE, keep: Keep | None = None) -> DataFrame:
    """Every production record with the lease and month it belongs to.

    A root carries its own lease and no month; a cycle its lease and its own
    month; remarks (22-24) the lease only; every other type the lease and the
    current month.
    """
    typed = _typed_frame(records, PRODUCTION, PRODUCTION_KEYS, [])
    if keep:
        typed = keep(typed, "keys")
    stamped = inherit_keys(
        typed,
        production_levels(),
        keep=["source_file", "record_index", "record_type"],
        block_size=block_size,
    )
    month = F.when(F.col("record_type").isin(*PRODUCTION_LEASE_ONLY_TYPES), F.lit(None).cast("string")).otherwise(
        F.col("rpt_cycle_key_yymm")
    )
    return stamped.select(
        "source_file", "record_index", "record_type", "district_code", "lease_nbr", month.alias("rpt_cycle_key_yymm")
    )


# Wellbore tape ---------------------------------------------------------------------------------


def wellbore_levels() -> list[Level]:
    """Every record belongs to the nearest preceding well root (type 01)."""
    return [Level("well", F.col("record_type") == F.lit("01"), {"api_number": F.col("__own_api")})]


def ingest_wellbores(
    records: DataFrame,
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep: Keep | None = None,
) -> Ingested:
    """Decode the wellbore tape: ``wells_root``, ``wells_completion``, ``wells_new_location``.

    Only roots, completions and locations enter the hierarchy step, so the
    shuffle carries about a tenth of the tape, already decoded.
    """
    tables = ["wells_root", "wells_completion", "wells_new_location"]
    typed = _typed_frame(records, WELLBORE, WELLBORE_KEYS, tables)
    if keep:
        typed = keep(typed, "decoded")
    counts = _counts(typed)
    stamped = _inherited(typed, ("01", "02", "13"), wellbore_levels(), tables[1:], typed if keep else records, block_size, keep)
    front = ["source_file", "record_index"]
    ing = Ingested(
        counts,
        WELLBORE.segments,
        {
            "wells_root": lambda: _unpack(typed, WELLBORE, "wells_root", front),
            "wells_completion": lambda: _unpack(stamped(), WELLBORE, "wells_completion", front + ["api_number"]),
            "wells_new_location": lambda: _unpack(stamped(), WELLBORE, "wells_new_location", front + ["api_number"]),
        },
    )
    return ing


def stamp_wellbore_records(records: DataFrame, *, block_size: int = DEFAULT_BLOCK_SIZE, keep: Keep | None = None) -> DataFrame:
    """Every wellbore record with the API number of the well it belongs to."""
    typed = _typed_frame(records, WELLBORE, WELLBORE_KEYS, [])
    if keep:
        typed = keep(typed, "keys")
    return inherit_keys(
        typed,
        wellbore_levels(),
        keep=["source_file", "record_index", "record_type"],
        block_size=block_size,
    )


# Flat tapes ------------------------------------------------------------------------------------


def ingest_lease_register(records: DataFrame, *, keep: Keep | None = None) -> Ingested:
    """Decode lease-register roots (``p4_root``); no record inherits a key."""
    typed = _typed_frame(records, LEASE_REGISTER, {}, ["p4_root"])
    if keep:
        typed = keep(typed, "decoded")
    counts = _counts(typed)
    front = ["source_file", "record_index"]
    return Ingested(counts, LEASE_REGISTER.segments, {"p4_root": lambda: _unpack(typed, LEASE_REGISTER, "p4_root", front)})


def ingest_organizations(records: DataFrame, *, keep: Keep | None = None) -> Ingested:
    """Decode operator organizations (``p5_organizations``) from ``A `` records."""
    typed = _typed_frame(records, ORGANIZATION, {}, ["p5_organizations"])
    if keep:
        typed = keep(typed, "decoded")
    counts = _counts(typed)
    front = ["source_file", "record_index"]
    return Ingested(
        counts, ORGANIZATION.segments, {"p5_organizations": lambda: _unpack(typed, ORGANIZATION, "p5_organizations", front)}
    )


INGESTS = {
    "production_tape": ingest_production,
    "lease_register_tape": ingest_lease_register,
    "organization_tape": ingest_organizations,
    "wellbore_tape": ingest_wellbores,
}
