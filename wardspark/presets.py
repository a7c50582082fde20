"""Default rule values of the urgent-care preset.

Every operator takes these as keyword defaults, so a deployment with other
thresholds passes its own values instead of editing code.
"""

from __future__ import annotations

# The 14 measurement columns of the visit ledger, in declared assay order.
ASSAYS = (
    "wbc", "crp", "lactate", "spo2", "hr", "temp_c", "sbp",
    "glucose", "creatinine", "sodium", "potassium", "troponin",
    "ua_nitrite", "cxr_infiltrate",
)

# Valid triage levels as typed in the ledger (exact text, no trimming).
ESI_LEVELS = ("1", "2", "3", "4", "5")

# Arrival modes in declared order.
ARRIVALS = ("walk_in", "ambulance", "referral")

# Hours of day counted as rush hours.
RUSH_HOURS = (10, 11, 17, 18, 19)

# Late-triage target: ESI at most 2 waiting more than 20 minutes.
LATE_ESI_MAX = 2
LATE_WAIT_MIN = 20.0

# Acuity weight base per ESI level 1..5, and the bumps added to it.
ACUITY_BASE = {1: 1.0, 2: 0.8, 3: 0.45, 4: 0.2, 5: 0.1}
AMBULANCE_BUMP = 0.25
HYPOXIA_BUMP = 0.10

# Hypoxia: SpO2 below this value.
HYPOXIA_SPO2 = 92.0

# Extra minutes quoted at rush hours.
RUSH_QUOTE_MIN = 8.0

# Risk bands: high at 0.45 or more, mid at 0.20 or more.
BAND_HIGH = 0.45
BAND_MID = 0.20

# Rule scorecard: intercept and the additive terms.
SCORE_INTERCEPT = 2.2
SCORE_ADMIT_BASE_MULT = 4.0
SCORE_TERMS = {
    "esi_le_2": 0.9,
    "age_ge_70": 0.8,
    "spo2_lt_92": 1.1,
    "lactate_gt_2": 0.9,
    "troponin_gt_0.04": 0.7,
    "ambulance": 0.4,
    "copd_respiratory": 0.35,
}

# Plausible bounds for vital signs before rounding.
CLIP_BOUNDS = {
    "spo2": (78.0, 100.0),
    "hr": (45.0, 180.0),
    "temp_c": (34.5, 41.2),
    "sbp": (70.0, 220.0),
}

# Protocol: tests with weight at least this are ordered next.
NEXT_TEST_WEIGHT = 0.7
# Conditions with a baseline admission rate at least this get 'consider_admit'.
ADMIT_HINT_BASE = 0.25

# Warning signs shared by every condition, then the condition-specific ones.
COMMON_WARNINGS = ("spo2 < 92", "sbp < 90", "lactate > 2.0")
CONDITION_WARNINGS = {
    "Influenza": ("copd + hypoxia",),
    "Pneumonia": ("cxr_infiltrate high + hypoxia",),
    "UTI": ("age >= 75 + fever",),
    "Chest_pain_workup": ("troponin above URL", "ongoing chest pain"),
}

# Red-flag assays, in reporting order.
RED_FLAG_ASSAYS = ("lactate", "spo2", "sbp", "troponin")

# Lab flag summary keeps this many flag records.
MAX_LAB_FLAGS = 12

# Comorbidity flags of the patient register, in reporting order.
COMORBIDITIES = ("htn", "dm", "copd", "cad")

# Placeholder patient for unidentified walk-ins.
PLACEHOLDER_PATIENT = "P0000"

# Defaults for ticket fields that intake messages do not carry.
TICKET_DEFAULTS = {"hour": 19, "sbp": 118.0, "lactate_f": 1.4, "troponin_f": 0.02, "rush": 1}

# Census forecast feature preset (unscaled numerics).
CENSUS_NUMERICS = ("dow", "is_weekend", "flu_wave", "is_heat", "enc_lag7", "enc_roll7")

# Admission model preset: numerics imputed and scaled, categoricals one-hot.
ADMIT_NUMERICS = (
    "age", "esi_n", "hour", "rush", "spo2", "hr", "temp_c", "sbp", "wbc",
    "lactate_f", "troponin_f",
)
ADMIT_CATEGORICALS = ("site", "arrival", "season")

# Patient segmentation features.
SEGMENT_FEATURES = ("age", "log_visits", "admits", "avg_esi", "comorbid", "recency_days")

# Time split: share of rows on or before the cutoff date.
TRAIN_FRACTION = 0.75
