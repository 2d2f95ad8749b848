"""Business rules for a survey program, separate from the code that applies them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

# Age segments. Every answer is reported under its survey's own segment and under ALL_AGES.
ADULT = "Adult"
CHILD = "Peds"
ALL_AGES = "All"

# The goal domain that holds the target for the mean across all domains.
OVERALL_DOMAIN = "Overall Mean"

# Sentinel values that the warehouse stores for unresolved keys.
UNMATCHED_KEY = -1
UNASSIGNED_DEPARTMENT = 0

# Reports truncate answers to this many characters, the width of the dashboard's column.
MAX_ANSWER_LENGTH = 500

# Default reporting period for library calls, fixed so that results are reproducible on any day.
# Passing ``None`` uses the current date or time, which is also the CLI default.
DEFAULT_RUN_DATE = date(2020, 1, 6)
DEFAULT_RUN_TIME = datetime(2020, 1, 6, 8, 15, 30)
DEFAULT_FISCAL_YEAR = 2020
DEFAULT_FISCAL_YEARS = (2019, 2020)

# Mappings from the goal planners' labels to the dashboard's labels.
SERVICE_LINE_MAPPING = {"Emergency": "Emergency Department"}
UNIT_MAPPING = {"Adults": ADULT, "Emergency": ALL_AGES, "Pediatric": CHILD}
DOMAIN_MAPPING = {
    "Arrival Overall": "Arrival",
    "Doctors Overall": "Doctors",
    "Family or Friends Overall": "Family or Friends",
    "Nurses Overall": "Nurses",
    "Overall": "Overall Assessment",
    "Overall Assessment (section)": OVERALL_DOMAIN,
    "Tests Overall": "Tests",
}

# Standard question ids for each section of an emergency visit.
VISIT_SECTIONS = {
    "arrival": (323, 324, 327, 328, 329),
    "nurses": (330, 332, 378, 379, 380),
    "doctors": (382, 383, 384, 385, 388),
    "tests": (389, 396, 397, 398),
    "family": (399, 400, 401),
}


@dataclass(frozen=True)
class LabelCorrection:
    """A correction for goals labelled with the wrong domain, identified by their values."""

    filed_under: str
    belongs_under: str
    goals: Sequence[Decimal]


# Fiscal 2020's two sets of overall goals were delivered with their labels swapped.
OVERALL_LABEL_CORRECTIONS = (
    LabelCorrection(
        "Overall Assessment",
        OVERALL_DOMAIN,
        (Decimal("0.863"), Decimal("0.865"), Decimal("0.880")),
    ),
    LabelCorrection(
        OVERALL_DOMAIN,
        "Overall Assessment",
        (Decimal("0.824"), Decimal("0.828"), Decimal("0.859")),
    ),
)


@dataclass(frozen=True)
class SurveyProgram:
    """Questionnaire and reporting rules for one service; defaults to the emergency service.

    Attributes:
        service_code: The service's code in ``responses``.
        loose_service_code: Whether that code is matched ignoring case and trailing spaces.
        goal_service_code: The service's code in the goal tables.
        unit: The service's display name on the dashboard.
        questions: The questions in scope for the dashboard, including the age question.
        custom_questions: Locally added questions, excluded from mean scores.
        verdict_questions: Questions about the overall visit rather than a single section.
        sections: The standard questions for each section of the visit.
        main_department_key: The fallback department for answers with none assigned.
        goal_department_id: The department that goals are recorded against.
        reporting_start: The first day that summaries cover.
        rolling_months: The number of full months the dashboard shows before the current one.
    """

    service_code: str = "ER"
    loose_service_code: bool = False
    goal_service_code: str = "ED"
    unit: str = "Emergency Department"
    # Warehouse question ids for the emergency questionnaire.
    questions: Sequence[int] = (
        323,
        324,
        326,
        327,
        328,
        329,
        330,
        332,
        378,
        379,
        380,
        382,
        383,
        384,
        385,
        388,
        389,
        396,
        397,
        398,
        399,
        400,
        401,
        429,
        431,
        433,
        434,
        435,
        436,
        437,
        440,
        441,
        442,
        446,
        449,
        450,
        1212,
        1213,
        1214,
    )
    custom_questions: Sequence[int] = (433, 435, 436, 437, 1212, 1213, 1214)
    age_question: int = 326
    overall_question: int = 446
    recommend_question: int = 450
    verdict_questions: Sequence[int] = (446, 449, 450)
    sections: Mapping[str, Sequence[int]] = field(default_factory=VISIT_SECTIONS.copy)
    adult_age: int = 18
    main_department_key: int = 378
    goal_department_id: int = 10243026
    goal_department_name: str = "MAIN EMERGENCY DEPT"
    reporting_start: date = date(2018, 7, 1)
    rolling_months: int = 24

    def __post_init__(self) -> None:
        if len(set(self.questions)) != len(self.questions):
            raise ValueError("a question is listed twice in the program's scope")

    @property
    def rating_questions(self) -> list[int]:
        """The in-scope questions answered on the five-point scale, in ascending order."""
        return sorted(set(self.questions) - {self.age_question})

    @property
    def specific_questions(self) -> list[int]:
        """The rating questions about a specific part of the visit."""
        return sorted(set(self.rating_questions) - set(self.verdict_questions))

    @property
    def standard_questions(self) -> list[int]:
        """The rating questions included in mean scores."""
        return sorted(set(self.rating_questions) - set(self.custom_questions))
