"""Business constants: thresholds, weights, score maxima and lookup lists.

All values that define the scoring model live here so that a change of
policy is a one-line edit and every job picks it up.
"""

from __future__ import annotations

# The five declared borrower segments.
SEGMENTS = ("salaried_urban", "gig_worker", "rural_farmer", "shg_woman", "small_vendor")
DEFAULT_SEGMENT = "salaried_urban"

# Score components in their usual order, with their maximum points.
COMPONENTS = (
    "payment_discipline",
    "financial_stability",
    "asset_verification",
    "digital_trust",
    "financial_awareness",
)
COMPONENT_MAX = {
    "payment_discipline": 250,
    "financial_stability": 250,
    "asset_verification": 150,
    "digital_trust": 100,
    "financial_awareness": 150,
}
SCORE_MAX = 900

# Segment weights, in hundredths, in component order
# (payment, stability, asset, digital, awareness).
SEGMENT_WEIGHTS = {
    "salaried_urban": (30, 30, 15, 10, 15),
    "gig_worker": (25, 35, 10, 10, 20),
    "rural_farmer": (20, 20, 30, 5, 25),
    "shg_woman": (25, 20, 15, 5, 35),
    "small_vendor": (30, 25, 15, 10, 20),
}
# Global weights, in hundredths, used when rescoring after new lesson activity.
RESCORE_WEIGHTS = (27, 26, 17, 8, 22)

# Score bands: lower bound and name, highest first; anything lower is the last name.
SCORE_BANDS = ((750, "Excellent"), (650, "Good"), (500, "Fair"), (300, "Needs Improvement"))
LOWEST_BAND = "Insufficient Data"
BAND_NAMES = ("Excellent", "Good", "Fair", "Needs Improvement", "Insufficient Data")

# Confidence levels from data completeness: lower bound and name; below is Low.
CONFIDENCE_LEVELS = ((0.8, "High"), (0.6, "Medium"))
LOWEST_CONFIDENCE = "Low"

APPROVAL_CUTOFF = 500

# What the bank offers to each score band.
BAND_DECISIONS = {
    "Excellent": "approve",
    "Good": "standard_terms",
    "Fair": "with_conditions",
    "Needs Improvement": "micro_loan_only",
    "Insufficient Data": "too_little_data",
}
# Reasons against an applicant that a decision names at most.
DECISION_REASONS = 4

# Savings ratio that borrowers are advised to reach, and the steps of the other advice.
ADVISED_SAVINGS_RATIO = 0.15
ADVISED_BILLS = 6
ADVISED_MODULES = 3

# Lesson modules recommended to each segment when awareness is low.
SEGMENT_MODULES = {
    "salaried_urban": ("LIT_001", "LIT_006", "LIT_002"),
    "gig_worker": ("LIT_002", "LIT_003", "LIT_005"),
    "rural_farmer": ("LIT_003", "LIT_001", "LIT_004"),
    "shg_woman": ("LIT_001", "LIT_003", "LIT_002"),
    "small_vendor": ("LIT_002", "LIT_005", "LIT_006"),
}
UNKNOWN_SEGMENT_MODULES = ("LIT_001", "LIT_002", "LIT_003")
LOW_AWARENESS = 60
HIGH_PRIORITY_AWARENESS = 30
MAX_IMPROVEMENT = 50

# Lesson topics that count as credit topics.
CREDIT_TOPICS = ("credit", "loans", "interest_rates")

# Bill types whose on-time count forms the utility streak.
UTILITY_BILLS = ("electricity", "water", "gas")

# Valuation reference year for property age.
AS_OF_YEAR = 2025

# Ownership status -> ownership score.
OWNERSHIP_SCORES = {"owned": 1.0, "joint": 0.7, "family": 0.4, "leased": 0.2}
# Property value bucket -> property value score.
VALUE_BUCKET_SCORES = {"50L+": 1.0, "15-50L": 0.75, "5-15L": 0.5, "0-5L": 0.25}

# Quiz pass mark, in percent.
QUIZ_PASS_MARK = 60

# Languages the service answers in, close relatives folded into Hindi, and the default.
SUPPORTED_LANGUAGES = ("hi", "mr", "te", "en", "kn", "ta", "gu", "or")
HINDI_RELATIVES = ("bn", "pa", "ur")
DEFAULT_LANGUAGE = "en"

# Ordered intent rules: (trigger keywords, [(keywords, intent), ...], fallback intent).
# Keywords match as lower-case substrings; the first rule whose trigger matches wins.
INTENT_RULES = (
    (
        ("score", "credit", "rating", "cibil"),
        (
            (("why", "low", "reason", "less", "improve"), "score_explanation"),
            (("increase", "better", "raise"), "score_improvement"),
        ),
        "score_check",
    ),
    (
        ("learn", "teach", "explain", "what is", "tell me about"),
        (
            (("loan", "emi", "borrow"), "literacy_loans"),
            (("save", "saving", "budget"), "literacy_savings"),
            (("upi", "digital", "online"), "literacy_upi"),
            (("interest", "rate"), "literacy_interest"),
            (("credit", "score"), "literacy_credit"),
        ),
        "literacy_general",
    ),
    (("help", "what can", "menu", "options"), (), "help"),
    (("profile", "income", "change", "update"), (), "profile_update"),
)
UNKNOWN_INTENT = "unknown"

# Cut-off for calling the literacy AUC uplift significant (a fixed rule, not a test).
UPLIFT_SIGNIFICANCE = 0.03

# Model settings used by the training jobs.
LOGISTIC_MAX_ITER = 100
LOGISTIC_REG = 0.01
GBT_ROUNDS = 100
GBT_DEPTH = 5
# Settings that the tuning job compares.
TUNED_DEPTHS = (3, 4, 5)
TUNED_ROUNDS = tuple(range(10, 101, 10))
SEED = 42
TEST_PERCENT = 20
KMEANS_K = 5

# Retrieval defaults.
TOP_K = 3
INDEX_CELLS = 4
INDEX_PROBES = 2
