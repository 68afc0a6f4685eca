"""Data-quality profiles of the decoded tapes and curated tables.

Every function takes a :class:`~tapeworks.plans.tapeset.TapeSet` and returns
a small DataFrame. Profiles read the decoded tables without gating, since
their purpose is to show what the gates would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.ebcdic import text_field
from tapeworks.functions.strings import pad_lease_number, padded_int
from tapeworks.operators import profiling as prof
from tapeworks.operators.layouts import with_record_type
from tapeworks.plans.tapes import LEASE_REGISTER, ORGANIZATION, TAPES
from tapeworks.plans.tapeset import TapeSet

# Decoded tables under their published names, by tape and table.
DECODED = {
    "production_roots": ("production_tape", "root"),
    "production_cycles": ("production_tape", "cycle"),
    "production_reports": ("production_tape", "production"),
    "previous_reports": ("production_tape", "prev_production"),
    "lease_register_roots": ("lease_register_tape", "p4_root"),
    "organizations": ("organization_tape", "p5_organizations"),
    "wellbore_roots": ("wellbore_tape", "wells_root"),
    "wellbore_completions": ("wellbore_tape", "wells_completion"),
    "wellbore_locations": ("wellbore_tape", "wells_new_location"),
}

PERCENTILES = (0.5, 0.9, 0.95, 0.99, 0.999, 0.9999, 1.0)
PERCENTILE_COLUMNS = ("p50", "p90", "p95", "p99", "p999", "p9999", "p100")
IMPOSSIBLE_DEPTH_FT = 40000
# Approximate box around the state used for coverage figures.
COVERAGE_LATITUDE = (25.8, 36.6)
COVERAGE_LONGITUDE = (-106.7, -93.4)


def decoded(ts: TapeSet, name: str) -> DataFrame:
    tape, table = DECODED[name]
    return ts.ingested(tape).tables[table]


def audit_record_counts(ts: TapeSet) -> DataFrame:
    """Per volume: bytes over record length, the remainder, and agreement with the census.

    Sizes come from the records, counts from the census that ingestion takes,
    so that a record lost or repeated on the way there shows.
    """
    parts = []
    for tape in TAPES.values():
        sizes = ts.records(tape.name).groupBy("source_file").agg(F.sum(F.length("record")).cast("long").alias("file_bytes"))
        census = ts.ingested(tape.name).counts.groupBy("source_file").agg(F.sum("count").alias("counted"))
        length = F.lit(tape.record_length)
        parts.append(
            sizes.join(census, "source_file", "left").withColumn("census_records", F.coalesce("counted", F.lit(0))).select(
                F.lit(tape.name).alias("tape"),
                "source_file",
                length.cast("int").alias("record_length"),
                "file_bytes",
                (F.col("file_bytes") / length).cast("long").alias("full_records"),
                F.pmod(F.col("file_bytes"), length).cast("int").alias("remainder"),
                "census_records",
                (F.col("census_records") == (F.col("file_bytes") / length).cast("long")).alias("agrees"),
            )
        )
    return prof.union_all(parts)


# Declared types of the decoded tables' columns, in lower case.
def _declared_types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def profile_nulls(ts: TapeSet) -> DataFrame:
    parts = []
    for name in DECODED:
        df = decoded(ts, name)
        parts.append(prof.column_nulls(df, name, _declared_types(df)))
    return prof.union_all(parts)


def profile_placeholders(ts: TapeSet) -> DataFrame:
    reports = decoded(ts, "production_reports")
    completions = decoded(ts, "wellbore_completions")
    roots = decoded(ts, "wellbore_roots")
    locations = decoded(ts, "wellbore_locations")
    return prof.union_all(
        [
            prof.placeholder_share(
                reports,
                "zero_volume",
                "production_reports",
                (F.col("oil_production_bbl") == 0) & (F.col("casinghead_gas_mcf") == 0),
            ),
            prof.placeholder_share(
                decoded(ts, "lease_register_roots"),
                "no_operator",
                "lease_register_roots",
                F.col("operator_number") == F.lit("000000"),
            ),
            prof.placeholder_share(
                decoded(ts, "organizations"), "blank_name", "organizations", F.col("organization_name") == F.lit("")
            ),
            prof.placeholder_share(
                roots, "unset_field_district", "wellbore_roots", F.col("field_district") == F.lit("00")
            ),
            prof.placeholder_share(roots, "unset_year", "wellbore_roots", F.col("orig_compl_year") == F.lit("0000")),
            prof.placeholder_share(
                locations,
                "unset_point",
                "wellbore_locations",
                (F.col("latitude") == F.lit(0.0)) & (F.col("longitude") == F.lit(0.0)),
            ),
            prof.placeholder_share(
                completions,
                "unset_completion_district",
                "wellbore_completions",
                (F.col("oil_code") == F.lit("O")) & (F.col("district_code") == F.lit("00")),
            ),
        ]
    )


def profile_value_ranges(ts: TapeSet) -> DataFrame:
    built = decoded_organization_dates(ts)
    roots = decoded(ts, "wellbore_roots")
    return prof.union_all(
        [
            prof.value_range(decoded(ts, "production_cycles"), "production_cycles", "rpt_cycle_key_yymm", F.col("rpt_cycle_key_yymm")),
            prof.value_range(decoded(ts, "production_reports"), "production_reports", "posting_year", F.col("posting_year")),
            prof.value_range(decoded(ts, "organizations"), "organizations", "p5_status", F.col("p5_status")),
            prof.value_range(built, "organizations", "date_built", F.col("date_built")),
            prof.value_range(
                roots.where(F.col("orig_compl_year") != F.lit("0000")),
                "wellbore_roots",
                "orig_compl_year",
                F.col("orig_compl_year"),
            ),
        ]
    )


def decoded_organization_dates(ts: TapeSet) -> DataFrame:
    """Date built (bytes 243-250) of every complete organization root."""
    from tapeworks.operators.layouts import decode_records

    return decode_records(ts.records(ORGANIZATION.name), ORGANIZATION, "p5_built")


def profile_frequencies(ts: TapeSet) -> DataFrame:
    """How often each code, status, flag, year and district occurs; every table is grouped once."""
    columns = {
        "production_cycles": ["rpt_cycle_key_yymm"],
        "production_reports": ["posting_year"],
        "production_roots": ["district_code"],
        "organizations": ["p5_status"],
        "wellbore_roots": ["plug_flag", "water_land_code", "field_district"],
    }
    parts = [prof.frequencies(decoded(ts, name), [(name, c) for c in listed]) for name, listed in columns.items()]
    oil = "wellbore_oil_completions"
    parts.append(
        prof.frequencies(
            decoded(ts, "wellbore_completions"),
            [("wellbore_completions", "oil_code"), (oil, "district_code"), (oil, "active_inactive_code")],
            only={oil: F.col("oil_code") == F.lit("O")},
        )
    )
    return prof.union_all(parts).orderBy(F.desc("count"), F.asc_nulls_first("value"))


DUPLICATE_KEYS = {
    "production_roots": ["district_code", "lease_nbr"],
    "production_cycles": ["district_code", "lease_nbr", "rpt_cycle_key_yymm"],
    "production_reports": ["district_code", "lease_nbr", "rpt_cycle_key_yymm"],
    "lease_register_roots": ["oil_gas_code", "district_code", "lease_nbr"],
    "organizations": ["operator_number"],
    "wellbore_roots": ["api_number"],
    "wellbore_completions": ["api_number"],
}


def profile_duplicates(ts: TapeSet) -> DataFrame:
    return prof.union_all(
        [
            prof.duplicates(decoded(ts, name), name, keys, ignore=("source_file", "record_index"))
            for name, keys in DUPLICATE_KEYS.items()
        ]
    )


def _six_digits(c: str):
    return F.col(c).rlike(r"^[0-9]{6}$")


def profile_invalid_values(ts: TapeSet) -> DataFrame:
    districts = [f"{i:02d}" for i in range(1, 15)]
    month = F.col("posting_month").try_cast("int")
    return prof.union_all(
        [
            prof.invalid_counts(
                decoded(ts, "production_roots"),
                "production_roots",
                {"oil_code": F.col("oil_code").isin("O"), "district_code": F.col("district_code").isin(*districts)},
            ),
            prof.invalid_counts(
                decoded(ts, "production_reports"),
                "production_reports",
                {
                    "corrected_report_flag": F.col("corrected_report_flag").isin("N", "Y"),
                    "filed_by_edi_flag": F.col("filed_by_edi_flag").isin("N", "Y", " "),
                    "posting_month": month.between(1, 12),
                    "oil_production_bbl": F.col("oil_production_bbl") >= 0,
                    "casinghead_gas_mcf": F.col("casinghead_gas_mcf") >= 0,
                },
            ),
            prof.invalid_counts(
                decoded(ts, "lease_register_roots"),
                "lease_register_roots",
                {"oil_gas_code": F.col("oil_gas_code").isin("O", "G"), "operator_number": _six_digits("operator_number")},
            ),
            prof.invalid_counts(
                decoded(ts, "organizations"),
                "organizations",
                {"operator_number": _six_digits("operator_number"), "p5_status": F.col("p5_status").isin("A", "I", "D", "S")},
            ),
            prof.invalid_counts(
                decoded(ts, "wellbore_roots"),
                "wellbore_roots",
                {
                    "plug_flag": F.col("plug_flag").isin("Y", "N"),
                    "water_land_code": F.col("water_land_code").isin("I", "B", "O", "L"),
                },
            ),
        ]
    )


def raw_field_histogram(records: DataFrame, key: str, position: int, length: int, field: str) -> DataFrame:
    """Histogram of a byte range of one record type that no layout decodes."""
    typed = with_record_type(records)
    return (
        typed.where(F.col("record_type") == F.lit(key))
        .groupBy(text_field("record", position, length).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(field).alias("field"), "value", "count")
    )


def profile_raw_fields(ts: TapeSet) -> DataFrame:
    return prof.union_all(
        [
            raw_field_histogram(ts.records(LEASE_REGISTER.name), "02", 19, 4, "effective_year"),
            raw_field_histogram(ts.records(ORGANIZATION.name), "A ", 243, 4, "year_built"),
        ]
    ).orderBy("field", "value")


def completions_per_decade(ts: TapeSet) -> DataFrame:
    roots = decoded(ts, "wellbore_roots").where(F.col("orig_compl_year") != F.lit("0000"))
    year = padded_int(F.col("orig_compl_year"))
    decade = (F.floor(year / F.lit(10)) * F.lit(10)).cast("int")
    return (
        roots.where(year.isNotNull())
        .groupBy(decade.alias("decade"))
        .agg(F.count(F.lit(1)).alias("wells"))
        .orderBy("decade")
    )


def coordinate_coverage(ts: TapeSet) -> DataFrame:
    loc = decoded(ts, "wellbore_locations")
    lat, lon = F.col("latitude"), F.col("longitude")
    real = F.coalesce((lat != F.lit(0.0)) | (lon != F.lit(0.0)), F.lit(False))
    outside = ~lat.between(*COVERAGE_LATITUDE) | ~lon.between(*COVERAGE_LONGITUDE)
    return loc.agg(
        F.count(F.lit(1)).alias("location_rows"),
        F.count_if(real).alias("real_points"),
        F.min(F.when(real, lat)).alias("min_latitude"),
        F.max(F.when(real, lat)).alias("max_latitude"),
        F.min(F.when(real, lon)).alias("min_longitude"),
        F.max(F.when(real, lon)).alias("max_longitude"),
        F.count_if(real & F.coalesce(outside, F.lit(False))).alias("outside_box"),
    )


def wells_per_lease(ts: TapeSet) -> DataFrame:
    """Distinct well numbers per oil lease, as a distribution.

    Counting distinct (lease, well) pairs first and leases second keeps both
    shuffles partially aggregated, so a lease holding a large share of all
    wells costs one partial count per map task, not one task of its own.
    """
    oil = decoded(ts, "wellbore_completions").where(F.col("oil_code") == F.lit("O"))
    per_lease = (
        oil.select("district_code", "lease_nbr", "well_nbr")
        .distinct()
        .groupBy("district_code", "lease_nbr")
        .agg(F.count(F.lit(1)).alias("wells_per_lease"))
    )
    return per_lease.groupBy("wells_per_lease").agg(F.count(F.lit(1)).alias("leases")).orderBy("wells_per_lease")


def _depth_values(ts: TapeSet) -> DataFrame:
    depth = padded_int(F.col("total_depth"))
    return decoded(ts, "wellbore_roots").select(depth.alias("depth")).where(F.col("depth").isNotNull())


def depth_percentiles(ts: TapeSet) -> DataFrame:
    """Exact percentiles computed on a depth-frequency table (bounded by distinct depths)."""
    freq = _depth_values(ts).groupBy("depth").agg(F.count(F.lit(1)).alias("count"))
    summary = freq.agg(
        F.sum("count").cast("long").alias("depth_rows"),
        F.when(F.sum("count") > 0, prof.exact_percentiles(freq, "depth", PERCENTILES)).alias("p"),
        F.coalesce(F.sum(F.when(F.col("depth") > IMPOSSIBLE_DEPTH_FT, F.col("count"))), F.lit(0)).cast("long").alias("above_40000"),
    )
    return summary.select(
        F.coalesce(F.col("depth_rows"), F.lit(0)).alias("depth_rows"),
        *[F.col("p")[i].cast("double").alias(name) for i, name in enumerate(PERCENTILE_COLUMNS)],
        "above_40000",
    )


def depth_percentiles_approx(ts: TapeSet, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with rank error at most 1/accuracy of the rows; exact counts."""
    values = _depth_values(ts)
    summary = values.agg(
        F.count(F.lit(1)).alias("depth_rows"),
        F.percentile_approx("depth", list(PERCENTILES), accuracy).alias("p"),
        F.count_if(F.col("depth") > IMPOSSIBLE_DEPTH_FT).alias("above_40000"),
    )
    return summary.select(
        "depth_rows",
        *[F.col("p")[i].cast("double").alias(name) for i, name in enumerate(PERCENTILE_COLUMNS)],
        "above_40000",
    )


def key_consistency(ts: TapeSet) -> DataFrame:
    """Cross-tape key figures in one row, each part a partially aggregated job."""
    ts.curated("oil_production", "lease_operators", "wells")
    oil = decoded(ts, "wellbore_completions").where(
        (F.col("oil_code") == F.lit("O")) & F.col("api_number").isNotNull()
    )
    per_well = oil.groupBy("api_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(F.col("district_code"), pad_lease_number(F.col("lease_nbr")))).alias("leases"),
        F.count_distinct("district_code").alias("districts"),
    )
    wells_part = per_well.agg(
        F.sum("n").cast("long").alias("oil_completions"),
        F.count(F.lit(1)).alias("oil_wells"),
        F.count_if(F.col("leases") > 1).alias("wells_on_several_leases"),
        F.count_if(F.col("districts") > 1).alias("wells_in_several_districts"),
    )
    counties = (
        ts.wells.where(F.col("county_code").isNotNull())
        .groupBy("lease_id")
        .agg(F.count_distinct("county_code").alias("counties"))
        .agg(F.count_if(F.col("counties") > 1).alias("leases_in_several_counties"))
    )
    production_leases = ts.oil_production.select(
        F.concat(F.col("district_code"), F.lit("-"), F.col("lease_nbr")).alias("lease_id")
    ).distinct()
    known = ts.lease_operators.select("lease_id").distinct().withColumn("__known", F.lit(True))
    matched = production_leases.join(known, "lease_id", "left").agg(
        F.count(F.lit(1)).alias("production_leases"),
        F.count_if(F.col("__known").isNotNull()).alias("matched_leases"),
    )
    merged = wells_part.unionByName(counties, allowMissingColumns=True).unionByName(matched, allowMissingColumns=True)
    one = merged.agg(
        *[
            F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
            for c in (
                "oil_completions",
                "oil_wells",
                "wells_on_several_leases",
                "wells_in_several_districts",
                "leases_in_several_counties",
                "production_leases",
                "matched_leases",
            )
        ]
    )
    return one.withColumn(
        "lease_match_rate", F.try_divide(F.col("matched_leases"), F.col("production_leases")).cast("double")
    )
