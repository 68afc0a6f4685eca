"""The four regulator tapes: record lengths, type keys, layouts and the district lookup.

All positions are 1-based byte offsets from the agency's record layouts.
Text fields keep their padding; cleaning happens in the curated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.functions.strings import strip_whitespace
from tapeworks.operators.layouts import PACKED, ZONED, Field, Layout, Tape


def _negate(c: Column) -> Column:
    # Longitudes are stored as the positive magnitude of a west longitude.
    # Subtracting from 0.0 keeps a stored zero at +0.0.
    return F.lit(0.0) - c


# Segment names of the production tape, by type key, as the census reports them.
PRODUCTION_SEGMENTS = {
    "01": "PDROOT (Root Segment)",
    "02": "PDORPTCY (Reporting Cycle Segment)",
    "03": "PDOPROD (Production Segment)",
    "04": "PDORMVDS (Discrepancy Removal Segment)",
    "05": "PDODSP (Disposition & Stock Adjustment)",
    "06": "PDOCSHDS (Casinghead Disposition)",
    "07": "PDOPRPV (Previous Production Report)",
    "08": "PDOCMPMT (Commingle Permit)",
    "09": "PDOCMPRD (Commingle Production)",
    "10": "PDOCMODS (Commingle Oil Disposition)",
    "11": "PDOOEB (Commingle Oldest Ending Balance)",
    "12": "PDOCMPV (Commingle Previous Prod Report)",
    "13": "PDOPRVAL (Previous Allowable)",
    "22": "PDREMARK (Production Remarks)",
    "23": "PDODSPRK (Oil Disposition Remarks)",
    "24": "PDOCMGRK (Oil Commingle Disposition Remarks)",
}

# Segment names of the lease register (P-4) tape, by type key.
LEASE_REGISTER_SEGMENTS = {
    "01": "P4ROOT (Root Segment)",
    "02": "P4INFO (General P-4 Filing Information)",
    "03": "P4GPN (Gatherer/Purchaser/Nominator)",
    "04": "P4REMARK (P-4 Remarks)",
    "05": "P4LSEPTR (Lease Pointer)",
    "06": "P4RESTR (Lease Restrictions)",
    "07": "P4LSENM (Lease Name)",
    "08": "P4LSERMK (Lease Remarks)",
    "09": "P4SEVR (Severance Information)",
    "10": "P4SEVRMK (Severance Remarks)",
    "11": "P4GSCHED (Gas Schedule Information)",
    "12": "P4GSCHCY (Gas Schedule Cycle)",
    "13": "P4GSECT (Gas Problem/Letter Section)",
    "14": "P4GLTRDT (Gas Problem/Letter Date & Type)",
    "15": "P4OSCHED (Oil Schedule Information)",
    "16": "P4OSCHCY (Oil Schedule Cycle)",
    "17": "P4OSECT (Oil Problem/Letter Section)",
    "18": "P4OLTRDT (Oil Problem/Letter Date & Type)",
    "19": "P4YATES (Yates Field Unit Information)",
    "20": "P4OUNIT (Schedule Unit Information)",
    "21": "P4OUNTCY (Schedule Unit Reporting Cycle)",
    "22": "P4OUNTPV (Previous Unit Allowable)",
    "23": "P4OUNTRK (Unit Remarks)",
    "24": "P4LSEXCP (Lease Exceptions)",
    "25": "P4CMPTR (Commingle Permit Pointer)",
    "26": "P4EXDATE (Form P-17 Exception Date)",
    "27": "P4FEEREC (P4 Fee Received)",
    "28": "P4CHECK (P4 Check Register)",
    "29": "P4SVRFEE (P4 Severance Fee)",
    "30": "P4FEEPAY (P4 Severance Fee Payment)",
}

# Record types of the organization (P-5) tape, by type key (letter keys keep
# their trailing space).
ORGANIZATION_SEGMENTS = {
    "1T": "Specialty/Activity Code Table (not org-specific)",
    "A ": "Organization Information (Root)",
    "F ": "Specialty Codes (specialty mailing addresses)",
    "H ": "Specialty Addresses by District",
    "J ": "Field Information (reserved for future use)",
    "K ": "Officer/Agent Information",
    "P ": "Remarks (RRC internal use)",
    "U ": "Activity Indicators",
    "R ": "Activity Restrictions",
}

# Segment names of the wellbore tape, by type key.
WELLBORE_SEGMENTS = {
    "01": "WBROOT (Well Bore Technical Data Root)",
    "02": "WBCOMPL (Well Bore Completion Information)",
    "03": "WBDATE (Well Bore Technical Data Forms File Date)",
    "04": "WBRMKS (Well Bore Remarks)",
    "05": "WBTUBE (Well Bore Tubing)",
    "06": "WBCASE (Well Bore Casing)",
    "07": "WBPERF (Well Bore Perforations)",
    "08": "WBLINE (Well Bore Liner)",
    "09": "WBFORM (Well Bore Formation)",
    "10": "WBSQEZE (Well Bore Squeeze)",
    "11": "WBFRESH (Well Bore Usable Quality Water Protection)",
    "12": "WBOLDLOC (Well Bore Old Location)",
    "13": "WBNEWLOC (Well Bore New Location)",
    "14": "WBPLUG (Well Bore Plugging Data)",
    "15": "WBPLRMKS (Well Bore Plugging Remarks)",
    "16": "WBPLREC (Well Bore Plugging Record)",
    "17": "WBPLCASE (Well Bore Plugging Data Casing-Tubing)",
    "18": "WBPLPERF (Well Bore Plugging Perfs)",
    "19": "WBPLNAME (Well Bore Plugging Data Nomenclature)",
    "20": "WBDRILL (Well Bore Drilling Permit Number)",
    "21": "WBWELLID (Well Bore Well-ID)",
    "22": "WB14B2 (14B2 Well)",
    "23": "WBH15 (H-15 Report)",
    "24": "WBH15RMK (H-15 Remarks)",
    "25": "WBSB126 (Senate Bill 126, 2-Yr Inactive Program)",
    "26": "WBDASTAT (Well Bore Drilling Permit Status)",
    "27": "WBW3C (Well Bore W3C Data)",
    "28": "WB14B2RM (Well Bore 14B2 Remarks)",
}

PRODUCTION = Tape(
    name="production_tape",
    record_length=102,
    segments=PRODUCTION_SEGMENTS,
    layouts={
        "root": Layout(
            "01",
            (
                Field("oil_code", 3, 1),
                Field("district_code", 4, 2),
                Field("lease_nbr", 6, 6),
                Field("movable_balance_bbl", 12, 5, PACKED),
                Field("beginning_oil_status_bbl", 17, 5, PACKED),
                Field("beginning_csghd_status_mcf", 22, 5, PACKED),
                Field("oldest_eom_balance_bbl", 27, 5, PACKED),
            ),
        ),
        "cycle": Layout(
            "02",
            (
                Field("rpt_cycle_key_yymm", 3, 4),
                Field("daily_oil_prorated_allow", 7, 5, PACKED),
                Field("daily_oil_exempt_allow", 12, 5, PACKED),
                Field("daily_csh_prorated_allow", 17, 5, PACKED),
                Field("daily_csh_exempt_allow", 22, 5, PACKED),
                Field("oil_allowable_cycle_bbls", 27, 5, PACKED),
                Field("csh_limit_cycle_mcf", 32, 5, PACKED),
                Field("oil_ending_balance_bbl", 53, 5, PACKED),
                Field("present_oil_status_bbl", 58, 5, PACKED),
                Field("present_csghd_status_mcf", 63, 5, PACKED),
            ),
        ),
        "production": Layout(
            "03",
            (
                Field("corrected_report_flag", 3, 1),
                Field("oil_production_bbl", 7, 5, PACKED),
                Field("casinghead_gas_mcf", 12, 5, PACKED),
                Field("casinghead_gas_lift_mcf", 17, 5, PACKED),
                Field("batch_number", 22, 3),
                Field("item_number", 25, 4),
                Field("posting_year", 29, 4),
                Field("posting_month", 33, 2),
                Field("posting_day", 35, 2),
                Field("filed_by_edi_flag", 37, 1),
            ),
        ),
        "prev_production": Layout(
            "07",
            (
                Field("prev_posting_year", 3, 4),
                Field("prev_posting_month", 7, 2),
                Field("prev_posting_day", 9, 2),
                Field("prev_batch_number", 11, 3),
                Field("prev_item_number", 14, 4),
                Field("prev_changed_flag", 18, 1),
                Field("prev_filed_by_edi_flag", 19, 1),
            ),
        ),
    },
)

LEASE_REGISTER = Tape(
    name="lease_register_tape",
    record_length=92,
    segments=LEASE_REGISTER_SEGMENTS,
    layouts={
        "p4_root": Layout(
            "01",
            (
                Field("oil_gas_code", 3, 1),
                Field("district_code", 4, 2),
                Field("lease_nbr", 6, 6),
                Field("operator_number", 21, 6),
            ),
        ),
    },
)

ORGANIZATION = Tape(
    name="organization_tape",
    record_length=350,
    segments=ORGANIZATION_SEGMENTS,
    layouts={
        "p5_organizations": Layout(
            "A ",
            (
                Field("operator_number", 3, 6),
                Field("organization_name", 9, 32, finish=strip_whitespace),
                Field("p5_status", 42, 1),
            ),
        ),
        # The organization root read for profiling: the date it was built.
        "p5_built": Layout("A ", (Field("date_built", 243, 8), Field("year_built", 243, 4))),
    },
)

WELLBORE = Tape(
    name="wellbore_tape",
    record_length=247,
    segments=WELLBORE_SEGMENTS,
    layouts={
        "wells_root": Layout(
            "01",
            (
                Field("api_number", 3, 8),
                Field("field_district", 15, 2),
                Field("res_cnty_code", 17, 3),
                Field("orig_compl_year", 21, 4),
                Field("orig_compl_month", 25, 2),
                Field("orig_compl_day", 27, 2),
                Field("total_depth", 29, 5),
                Field("plug_flag", 91, 1),
                Field("water_land_code", 132, 1),
            ),
        ),
        "wells_completion": Layout(
            "02",
            (
                Field("oil_code", 3, 1),
                Field("district_code", 4, 2),
                Field("lease_nbr", 6, 5),
                Field("well_nbr", 11, 6),
                Field("active_inactive_code", 46, 1),
            ),
        ),
        "wells_new_location": Layout(
            "13",
            (
                Field("loc_county", 3, 3),
                Field("latitude", 133, 10, ZONED, scale=7),
                Field("longitude", 143, 10, ZONED, scale=7, finish=_negate),
            ),
        ),
    },
)

TAPES = {t.name: t for t in (PRODUCTION, LEASE_REGISTER, ORGANIZATION, WELLBORE)}

# Stored district code -> public district id -> informal region name. The
# names are informal and "South Texas" occurs twice, so never group by name.
DISTRICTS = (
    ("01", "1", "South Texas"),
    ("02", "2", "Coastal Bend"),
    ("03", "3", "Gulf Coast"),
    ("04", "4", "South Texas"),
    ("05", "5", "North-Central Texas"),
    ("06", "6", "East Texas"),
    ("07", "6E", "East Texas East"),
    ("08", "7B", "Eastern Permian"),
    ("09", "7C", "Central Permian"),
    ("10", "8", "Permian Basin"),
    ("11", "8A", "Northern Permian"),
    ("12", "8B", "RESERVED"),
    ("13", "9", "North Texas"),
    ("14", "10", "Panhandle"),
)

DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("district_code", T.StringType(), False),
        T.StructField("rrc_district_id", T.StringType(), False),
        T.StructField("district_name", T.StringType(), False),
    ]
)


def district_lookup(spark: SparkSession) -> DataFrame:
    """The 14-row district lookup: district_code, rrc_district_id, district_name."""
    return spark.createDataFrame(list(DISTRICTS), DISTRICT_SCHEMA)


def district_id(code: Column) -> Column:
    """Stored district code to public district id; null for unknown codes.

    A literal map evaluated in the projection, so no join is needed.
    """
    lookup = F.create_map(*[F.lit(x) for code_, id_, _ in DISTRICTS for x in (code_, id_)])
    return F.try_element_at(lookup, code)
