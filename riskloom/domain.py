"""Key columns and constants for hierarchical condition category (HCC) risk adjustment."""

# Identifiers are only unique within their source feed, so every entity key includes data_source.
PERSON_KEYS = ("person_id", "data_source")
MEMBER_KEYS = ("person_id", "payer", "data_source")
MEMBER_YEAR_KEYS = (*MEMBER_KEYS, "payment_year")
PAYER_YEAR_KEYS = ("payer", "data_source", "payment_year")
CLAIM_KEYS = (*MEMBER_KEYS, "claim_id")
CLAIM_LINE_KEYS = (*CLAIM_KEYS, "claim_line_number")
HCC_KEYS = ("model_version", "hcc_code")
PERIOD_KEYS = ("payment_year", "collection_start_date", "collection_end_date")

V24 = "V24"
V28 = "V28"
LAST_V24_PAYMENT_YEAR = 2025

ICD_10_CM = "icd-10-cm"

# Placeholder payer for clinical chart data, which is not billed to any plan.
CLINICAL_PAYER = "clinical source"

DEMOGRAPHIC = "Demographic"
DISEASE = "Disease"
ENROLLMENT_INTERACTION = "Enrollment Interaction"
DISABLED_INTERACTION = "Disabled Interaction"
DISEASE_INTERACTION = "Disease Interaction"
HCC_COUNT = "HCC Count"
ADJUSTMENT = "Adjustment"

# Model segments: community (by dual status and entitlement), institutional, and new enrollee.
SEGMENTS = ("CNA", "CND", "CFA", "CFD", "CPA", "CPD", "INS", "E", "SNPNE")
