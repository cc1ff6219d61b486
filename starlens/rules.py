"""Business rules for the exam warehouse and its exploratory report."""

from starlens.functions.numbers import Bins
from starlens.schema import CATEGORICAL_ATTRIBUTES, MEASURES, REQUIRED_KEYS

# Maximum label length accepted in staging, in characters.
MAX_LABEL_LENGTHS = {**dict.fromkeys(CATEGORICAL_ATTRIBUTES, 50), "gender": 10}

# An exam score further than this many population standard deviations from the mean is an outlier.
OUTLIER_SIGMAS = 3

# Nulls in these columns are imputed with the column mean. The exam score is never imputed.
MEAN_IMPUTED_COLUMNS = (
    "hours_studied",
    "attendance",
    "sleep_hours",
    "previous_scores",
    "tutoring_sessions",
)

# Known misspellings of gender values, mapped to their corrections.
GENDER_TYPOS = {"femlae": "female", "mlae": "male"}

# Categorical columns that are lowercased and trimmed during cleaning.
STANDARDISED_LABELS = (
    "gender",
    "school_type",
    "parental_involvement",
    "access_to_resources",
    "extracurricular_activities",
    "motivation_level",
    "internet_access",
    "teacher_quality",
    "peer_influence",
)

# Ordinal encodings of the income and distance labels in the star schema.
INCOME_CODES = {"low": 20000, "moderate": 50000, "high": 100000}
DISTANCE_CODES = {"near": 5, "moderate": 10, "far": 20}
ORDINAL_CODES = {"family_income": INCOME_CODES, "distance_from_home": DISTANCE_CODES}
# These add two labels that schools use. The default codes drop students with either label.
EXTENDED_INCOME_CODES = {**INCOME_CODES, "medium": 50000}
EXTENDED_DISTANCE_CODES = {**DISTANCE_CODES, "very far": 40}

# Validation rules for fact rows.
NON_NEGATIVE_COLUMNS = (*MEASURES, *REQUIRED_KEYS)
ALLOWED_VALUES = {
    "gender": ("male", "female"),
    "family_income": tuple(INCOME_CODES.values()),
    "peer_influence": ("positive", "neutral", "negative", "some"),
    "learning_disabilities": ("yes", "no", "none"),
    "distance_from_home": tuple(DISTANCE_CODES.values()),
}

# The score bands [0, 50], (50, 75] and (75, 101], and their labels.
SCORE_EDGES = (0, 50, 75, 101)
PREVIOUS_BANDS = Bins(SCORE_EDGES, ("low", "medium", "high"), "Out of Range")
EXAM_BANDS = Bins(SCORE_EDGES, ("Low", "Medium", "High"), "Out of Range")

# Bin edges for the histogram of weekly study hours.
STUDY_HOUR_EDGES = (0, 6, 11, 16, 21, 26, 31, 36, 41, 46)

# Attributes whose value shares are reported for each cohort. Keys must match gender exactly.
COHORT_SHARES = {
    "Male": ("family_income", "internet_access"),
    "Female": ("family_income", "teacher_quality", "internet_access"),
}
COHORTS = tuple(COHORT_SHARES)

# The (x, hue) attributes of the grouped bar charts drawn for each cohort.
COHORT_CROSSTABS = (
    ("family_income", "school_type"),
    ("motivation_level", "parental_involvement"),
    ("family_income", "learning_disabilities"),
    ("teacher_quality", "school_type"),
    ("peer_influence", "motivation_level"),
    ("hours_studied", "school_type"),
    ("internet_access", "school_type"),
    ("tutoring_sessions", "school_type"),
)
