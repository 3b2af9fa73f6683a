"""Clinical definitions."""

from tamiz.functions import sql, text

# The only negative diagnosis; every other value is a type of diabetes.
HEALTHY_DIAGNOSIS = "No diabetes"

# Age group labels keyed by inclusive upper bound in years, plus the open-ended oldest group.
AGE_GROUPS = {30: "<=30", 45: "31-45", 60: "46-60"}
OLDEST_AGE_GROUP = "60+"


def body_mass_index(weight_kg: str, height_cm: str) -> str:
    """Return BMI in kilograms per square metre, or null if the height is zero."""
    return f"try_divide({weight_kg}, pow({height_cm} / 100, 2))"


def age_group(age: str) -> str:
    cases = " ".join(
        f"WHEN {age} <= {max_age} THEN {sql.literal(label)}"
        for max_age, label in AGE_GROUPS.items()
    )
    return (
        f"CASE {cases} WHEN {age} IS NOT NULL THEN {sql.literal(OLDEST_AGE_GROUP)} END"
    )


def has_diabetes(diagnosis: str) -> str:
    """Return 0 if the trimmed diagnosis is `HEALTHY_DIAGNOSIS`, 1 for any other, or null if it is missing."""
    return f"int({text.trimmed(diagnosis)} != {sql.literal(HEALTHY_DIAGNOSIS)})"
