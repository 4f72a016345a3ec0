"""Fixed schemas of the six raw feeds, their business keys and sentinels.

Raw tables are typed as a warehouse load leaves them: every delivered row,
stamped with ``source_file`` and ``_ingested_at``.  CSV feeds bind by
position, so the column order below is the order of the delivered files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

LINEAGE_DDL = "source_file STRING, _ingested_at TIMESTAMP_NTZ"

ELIGIBILITY_DDL = (
    "member_id STRING, first_name STRING, last_name STRING, dob DATE, gender STRING, "
    "plan_id STRING, plan_name STRING, payer_id STRING, coverage_start DATE, "
    "coverage_end DATE, member_group_id STRING, subscriber_id STRING, "
    "product_type STRING, metal_tier STRING, address_zip STRING, state STRING"
)

CLAIM_HEADER_DDL = (
    "claim_id STRING, member_id STRING, payer_id STRING, provider_id STRING, "
    "billing_npi STRING, rendering_npi STRING, taxonomy_code STRING, tin STRING, "
    "claim_type STRING, service_from TIMESTAMP_NTZ, service_to TIMESTAMP_NTZ, "
    "place_of_service STRING, facility_type_code STRING, claim_frequency_code STRING, "
    "claim_submit_date TIMESTAMP_NTZ, claim_status STRING, total_charge DECIMAL(38,2), "
    "drg_code STRING, icn STRING, tcn STRING, updated_at TIMESTAMP_NTZ"
)

CLAIM_LINE_DDL = (
    "claim_id STRING, line_num BIGINT, cpt_code STRING, icd_code STRING, units BIGINT, "
    "charge_amount DECIMAL(38,2), allowed_amount DECIMAL(38,2), paid_amount DECIMAL(38,2), "
    "denial_code STRING, modifier1 STRING, modifier2 STRING, modifier3 STRING, "
    "modifier4 STRING, revenue_code STRING, pos_code STRING, rendering_npi STRING, "
    "service_from DATE, service_to DATE"
)

REMIT_DDL = (
    "remit_id STRING, claim_id STRING, line_num BIGINT, paid_amount DECIMAL(38,2), "
    "denial_code STRING, adj_amount DECIMAL(38,2), remit_dt DATE, group_code STRING, "
    "remark_code STRING, reason_description STRING, allowed_amount DECIMAL(38,2), "
    "billed_amount DECIMAL(38,2), payment_id STRING, payment_method STRING, "
    "payment_dt DATE, payer_claim_control_number STRING, trace_number STRING"
)

PROVIDER_DDL = (
    "provider_id STRING, npi STRING, tin STRING, taxonomy STRING, specialty STRING, "
    "location_id STRING, active_flag INT"
)

PAYER_DDL = "payer_id STRING, payer_name STRING, payer_group STRING"

# Business (delivered) columns of each feed, keyed by raw table name.
BUSINESS_DDL = {
    "eligibility": ELIGIBILITY_DDL,
    "claim_headers": CLAIM_HEADER_DDL,
    "claim_lines": CLAIM_LINE_DDL,
    "remits": REMIT_DDL,
    "providers": PROVIDER_DDL,
    "payers": PAYER_DDL,
}

FEEDS = tuple(BUSINESS_DDL)


def business_schema(table: str) -> T.StructType:
    """Delivered columns of a feed, without lineage."""
    return T._parse_datatype_string(BUSINESS_DDL[table])


def raw_schema(table: str) -> T.StructType:
    """Columns of a raw table: the delivered columns plus load lineage."""
    return T._parse_datatype_string(BUSINESS_DDL[table] + ", " + LINEAGE_DDL)


# Sentinels used by the models.
OPEN_COVERAGE_END = _dt.date(9999, 12, 31)          # open coverage end
OPEN_VALIDITY_END = _dt.datetime(9999, 12, 31)      # open snapshot validity end
MISSING_LOAD_TIME = _dt.datetime(1900, 1, 1)        # a load time that is absent
COVERAGE_TEST_OPEN_END = _dt.date(2999, 12, 31)     # open end used by the coverage-flag test
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"   # text standing for NULL inside surrogate keys
DENIED_STATUS = "Denied"                             # the status that counts as denied

# Columns the snapshot compares to decide whether a member version changed.
SNAPSHOT_TRACKED = (
    "plan_name", "product_type", "metal_tier", "member_group_id", "subscriber_id",
    "coverage_start", "coverage_end", "address_zip", "state", "dob", "gender",
)
MEMBER_KEY = ("member_id", "payer_id", "plan_id")
LINE_KEY = ("claim_id", "line_num")
