"""Schema definitions for every table that the jobs read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MEASURE = DecimalType(5, 2)
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Student attributes reported by schools, in source file column order.
ATTRIBUTE_TYPES = {
    "hours_studied": MEASURE,
    "attendance": MEASURE,
    "parental_involvement": TEXT,
    "access_to_resources": TEXT,
    "extracurricular_activities": TEXT,
    "sleep_hours": MEASURE,
    "previous_scores": MEASURE,
    "motivation_level": TEXT,
    "internet_access": TEXT,
    "tutoring_sessions": INT,
    "family_income": TEXT,
    "teacher_quality": TEXT,
    "school_type": TEXT,
    "peer_influence": TEXT,
    "physical_activity_hw": MEASURE,
    "learning_disabilities": TEXT,
    "parental_education_level": TEXT,
    "distance_from_home": TEXT,
    "gender": TEXT,
    "exam_score": MEASURE,
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
CATEGORICAL_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if ATTRIBUTE_TYPES[name] == TEXT
)
NUMERIC_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if name not in CATEGORICAL_ATTRIBUTES
)

# Enrolment form fields used as the join key to match a student across both courses.
MATCH_TYPES = {
    "school": TEXT,
    "sex": TEXT,
    "age": INT,
    "address": TEXT,
    "famsize": TEXT,
    "pstatus": TEXT,
    "medu": INT,
    "fedu": INT,
    "mjob": TEXT,
    "fjob": TEXT,
    "reason": TEXT,
    "nursery": TEXT,
    "internet": TEXT,
}
MATCH_ATTRIBUTES = tuple(MATCH_TYPES)
FORM_TYPES = {**MATCH_TYPES, "absences": INT, "grade": INT, "remark": TEXT}
COURSES = ("course_math", "course_language")


@dataclass(frozen=True)
class Dimension:
    """A dimension table's name, surrogate key and natural key attributes."""

    name: str
    key: str
    attributes: tuple[str, ...]


# Student profile attributes form a dimension and are also denormalised onto each fact.
PROFILE_TYPES = {
    "gender": TEXT,
    "family_income": INT,
    "peer_influence": TEXT,
    "learning_disabilities": TEXT,
    "distance_from_home": INT,
}
DIM_TUTORING = Dimension("dim_tutoring", "tutoring_id", ("tutoring_sessions",))
DIM_TEACHER = Dimension("dim_teacher", "teacher_id", ("teacher_quality",))
DIM_SCHOOL = Dimension("dim_school", "school_id", ("school_type",))
DIM_RESOURCES = Dimension(
    "dim_resources", "resource_id", ("access_to_resources", "parental_involvement")
)
DIM_MOTIVATION = Dimension("dim_motivation", "motivation_id", ("motivation_level",))
DIM_STUDENT = Dimension("dim_student", "student_dim_id", tuple(PROFILE_TYPES))

# Every fact must reference these five dimensions; the profile key is optional.
REQUIRED_DIMENSIONS = (
    DIM_TUTORING,
    DIM_TEACHER,
    DIM_SCHOOL,
    DIM_RESOURCES,
    DIM_MOTIVATION,
)
DIMENSIONS = (*REQUIRED_DIMENSIONS, DIM_STUDENT)
REQUIRED_KEYS = tuple(dimension.key for dimension in REQUIRED_DIMENSIONS)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
LOOKUP_ATTRIBUTES = tuple(
    name for dim in REQUIRED_DIMENSIONS for name in dim.attributes
)
MEMBER_TYPES = {
    **PROFILE_TYPES,
    **{name: ATTRIBUTE_TYPES[name] for name in LOOKUP_ATTRIBUTES},
}

MEASURES = (
    "hours_studied",
    "attendance",
    "sleep_hours",
    "previous_scores",
    "exam_score",
)

TABLE_SCHEMAS = {
    "student_staging": build_schema(student_id=ID, **ATTRIBUTE_TYPES, school=TEXT),
    "student_changes": build_schema(
        change_id=ID,
        student_id=ID,
        change_type=TEXT,
        changed_at=TIME,
        received_at=TIME,
        **ATTRIBUTE_TYPES,
        school=TEXT,
    ),
    "import_lines": build_schema(
        line_id=ID,
        feed=TEXT,
        school=TEXT,
        file_name=TEXT,
        line_no=INT,
        sent_at=TIME,
        line_text=TEXT,
    ),
    "fact_exam": build_schema(
        student_id=ID,
        **dict.fromkeys(MEASURES, MEASURE),
        **dict.fromkeys(DIMENSION_KEYS, ID),
        **PROFILE_TYPES,
    ),
    **{course: build_schema(row_id=ID, **FORM_TYPES) for course in COURSES},
    **{
        dim.name: build_schema(
            **{dim.key: ID}, **{a: MEMBER_TYPES[a] for a in dim.attributes}
        )
        for dim in DIMENSIONS
    },
}
STAGING_COLUMNS = tuple(TABLE_SCHEMAS["student_staging"].names)
FACT_COLUMNS = tuple(TABLE_SCHEMAS["fact_exam"].names)
REQUIRED_FACT_COLUMNS = tuple(name for name in FACT_COLUMNS if name != DIM_STUDENT.key)
