"""Model registry: the warehouse tables, their upstream dependencies and each fact's merge key.

To add a model, declare it here and list it in its layer. The daily run and the gated build then write it.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.models import facts, stage
from reelmart.schemas import RAW_TABLES


class Model(NamedTuple):
    """A table that ``transform`` computes from its input tables and the run timestamp.

    Fact models also have a merge ``key``; see :func:`fact` for the remaining fields.
    """

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    key: tuple[str, ...] = ()
    grouped_by_key: bool = False
    count_keys: Callable[..., DataFrame] | None = None
    measure: str | None = None

    def build(
        self, read_table: Callable[[str], DataFrame], run_at: datetime
    ) -> DataFrame:
        """Build the model's DataFrame, loading each input by name with ``read_table``."""
        return self.transform(*map(read_table, self.inputs), run_at=run_at)

    def source_keys(
        self, read_table: Callable[[str], DataFrame], run_at: datetime
    ) -> DataFrame:
        """Return each key that :meth:`build` produces, with its row count as ``source_rows``."""
        if self.count_keys:
            return self.count_keys(*map(read_table, self.inputs))
        return (
            self.build(read_table, run_at)
            .groupBy(*self.key)
            .agg(F.count("*").alias("source_rows"))
        )


def fact(
    name: str,
    inputs: tuple[Model, ...],
    transform: Callable[..., DataFrame],
    key: tuple[str, ...],
    **options
) -> Model:
    """Declare a fact model that is built from its inputs by ``transform`` and merged on ``key``.

    Every merge first checks for duplicate keys, unless ``grouped_by_key`` is set.
    ``count_keys`` optionally counts rows per key more cheaply than building the fact, and ``measure``
    names a column whose total is reported by merges.
    """
    input_names = tuple(model.name for model in inputs)
    return Model(
        name,
        input_names,
        lambda *tables, run_at: facts.with_updated_at(transform(*tables), run_at),
        key,
        **options
    )


DETAILS = Model("show_details_stage", ("titles_raw",), stage.clean_details)
CREDITS = Model(
    "credits_stage",
    ("credits_raw",),
    lambda credits, run_at: stage.clean_credits(credits),
)
SCORES = Model(
    "scores_votes_stage",
    ("titles_raw",),
    lambda titles, run_at: stage.clean_scores(titles),
)

POPULARITY = fact(
    "popularity_fact",
    (DETAILS, SCORES),
    facts.spread_popularity,
    ("id",),
    count_keys=facts.popularity_keys,
)
ACTORS = fact(
    "actors_dominating_fact",
    (DETAILS, CREDITS),
    facts.actor_appearances,
    facts.APPEARANCE_KEY,
    grouped_by_key=True,
    measure="total_performances",
)
SHARES = fact(
    "content_type_share_fact",
    (DETAILS,),
    facts.type_shares,
    ("genre",),
    grouped_by_key=True,
)
TITLE_COUNTRIES = fact(
    "title_country_fact", (DETAILS,), facts.title_countries, ("id", "country")
)

STAGE_MODELS = (DETAILS, CREDITS, SCORES)
FACT_MODELS = (POPULARITY, ACTORS, SHARES)
ALL_TABLES = (
    *RAW_TABLES.values(),
    *(model.name for model in STAGE_MODELS + FACT_MODELS),
)
