"""Business parameters.  Each job takes these as defaults it can override."""

from __future__ import annotations

import datetime as dt

# Contract statuses of a consultation decision.
CONTRACT_STATUS_IDS = (1, 5, 6)

# Fixed local zone of the reports: UTC minus six hours all year.
LOCAL_OFFSET = "-06:00"

# Matters and intakes are signed by the local intake date before this day.
CUTOVER_DATE = dt.date(2024, 9, 1)

# Matter sync: first open date loaded and the excluded integration user.
MATTER_MIN_OPEN_DATE = dt.date(2024, 7, 27)
INTEGRATION_USER_ID = "0U5000000000000XYZ"

# Intake sync: leads created or converted after this instant (UTC).
INTAKE_MIN_TIME = dt.datetime(2024, 7, 27, 12, 6, 40)
# Intake statuses that qualify a lead without QA approval.
INTAKE_QUALIFYING_STATUSES = (
    "remedy review",
    "consulted",
    "contract sent",
    "contract scheduled",
    "converted",
)
# Words that mark test and training records in client names.
TEST_RECORD_TERMS = ("test", "train")

# Trust deposits: matters opened on or after this date.
TRUST_MIN_OPEN_DATE = dt.date(2024, 11, 1)
# Payment statuses that count as paid, and the trust invoice type.
PAID_STATUSES = ("completed", "success")
MATTER_FEE = "matter fee"

# Address repair: forms filled at or after this naive UTC time.
REPAIR_MIN_FORM_TIME = dt.datetime(2024, 10, 1, 5, 56, 58, 541000)

# Id backfill: forms filled in this inclusive window, and the first
# qualification creation time (UTC) that counts.
BACKFILL_FORM_START = dt.datetime(2025, 1, 1, 5, 56, 58, 541000)
BACKFILL_FORM_END = dt.datetime(2025, 1, 31, 5, 56, 58, 541000)
BACKFILL_MIN_QUALIFICATION_TIME = dt.datetime(2024, 7, 28, 15, 41, 26, 952000)

# Office opening dates; SAT was always open.  Forms before an opening go to
# the virtual office.
OFFICE_OPENINGS = {
    "SAT": None,
    "HOU": dt.date(2023, 6, 3),
    "DAL": dt.date(2023, 7, 8),
    "ATX": dt.date(2023, 8, 5),
    "MCTX": dt.date(2023, 11, 10),
    "PHX": dt.date(2024, 4, 27),
}
VIRTUAL_OFFICE = "VIRTUAL"

# Department inference from case type and sub-type.
FAMILY = "Family"
REMOVAL = "Removal"

# Responsible attorney per department (invented defaults).
FAMILY_ATTORNEY = "Attorney F"
REMOVAL_ATTORNEY = "Attorney R"

# Consultation outcome labels of CRM intakes.
CONVERTED_LABEL = "Converted to contract"
DNQ_LABEL = "Does not qualify"
ANALYST_STATUS_IDS = {
    "Informative Consultation": 2,
    "Missed Consultation": 4,
    "Not converted": 7,
}
# The same outcomes by the status ids of legacy decisions.
CONSULTATION_STATUS_NAMES = {1: CONVERTED_LABEL, 3: DNQ_LABEL} | {
    code: label for label, code in ANALYST_STATUS_IDS.items()
}

# Consultation metrics period, both ends inclusive, at 00:00 UTC-5.
METRICS_PERIOD_START = dt.datetime(2024, 4, 15, 5, 0, 0)
METRICS_PERIOD_END = dt.datetime(2024, 7, 28, 5, 0, 0)

# Default report dates.
AGE_AS_OF = dt.date(2025, 7, 1)
OVERDUE_AS_OF = dt.date(2025, 6, 30)
OVERDUE_MIN_DAYS = 30
LATE_LANDING_DAYS = 7

# First file review task: its name, and staff ids never assigned.
FILE_REVIEW_TASK = "New File Review"
LAWYER_USER_TYPE = "Attorney"

# Deep links to records (invented hosts; set to the firm's systems).
LEGACY_PERSON_URL = "https://legacy.example.invalid/contacts/person/"
CRM_MATTER_URL = "https://crm.example.invalid/r/Matter/"
CRM_INTAKE_URL = "https://crm.example.invalid/r/Intake/"
CRM_URL_SUFFIX = "/view"

# Legacy contracts: the consulting attorney code of family cases.
FAMILY_ATTORNEY_CODE = "FA"
