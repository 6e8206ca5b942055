import random
from collections import Counter, defaultdict

from reelmart.learning import casting
from reelmart.models.views import filter_named_credits
from tests.support import (
    assert_same_rows,
    credit,
    make_input_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
    title,
)


def catalogue(
    spark, num_titles: int, directors: int, actors: int, more: list[dict] = ()
):
    """Generate random titles across many genres, and credits with a skewed actor distribution."""
    rng = random.Random(1)
    titles = []
    credits = list(more)
    weights = [1 / (actor + 1) for actor in range(actors)]
    for title_id in map(str, range(num_titles)):
        titles.append(
            title(
                title_id,
                genres=",".join(f"G{genre}" for genre in rng.sample(range(30), 2)),
            )
        )
        credits.append(credit(title_id, f"P{rng.randrange(directors)}", "DIRECTOR"))
        credits += [
            credit(title_id, f"P{actor}")
            for actor in rng.choices(range(actors), weights, k=8)
        ]
    return make_input_df(spark, "titles_raw", titles), make_input_df(
        spark, "credits_raw", credits
    )


def test_shuffle_size_is_bounded_for_prolific_directors(spark):
    titles_df, credits_df = catalogue(spark, 1000, directors=40, actors=4000)
    assert (
        measure_shuffle_bytes(casting.recommend_actors(titles_df, credits_df))
        < 600 * credits_df.count()
    )


def test_recommendations_with_pruning_and_slicing_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(casting, "PLACES_PER_SLICE", 7)
    monkeypatch.setattr(casting, "DIRECTORS_PER_SLICE", 20)
    skewed_credits = [
        credit(title_id, f"P{person}")
        for title_id, step in (("0", 3), ("1", 4))
        for person in range(0, 120, step)
    ]
    skewed_credits += [
        credit(str(i), f"P{person}", "DIRECTOR")
        for i in (0, 1)
        for person in range(6 * i, 6 * i + 12)
    ]
    titles_df, credits_df = catalogue(
        spark, 400, directors=150, actors=300, more=skewed_credits
    )
    roles_df = filter_named_credits(credits_df).select("id", "name", "role").distinct()
    filmographies = defaultdict(lambda: defaultdict(set))
    pools_by_title = defaultdict(list)
    for title_id, name, role in collect_sorted_rows(roles_df):
        filmographies[role][name].add(title_id)
    for title_id, pool in collect_sorted_rows(
        casting.assign_candidate_pools(titles_df, roles_df)
    ):
        pools_by_title[title_id].append(pool)

    def count_by_pool(title_ids) -> Counter:
        return Counter(
            pool for title_id in title_ids for pool in pools_by_title[title_id]
        )

    pool_sizes = count_by_pool(pools_by_title)
    expected = []
    for director, director_titles in sorted(filmographies["DIRECTOR"].items()):
        director_counts, candidates = count_by_pool(director_titles), []
        for actor, actor_titles in filmographies["ACTOR"].items():
            if actor != director and not actor_titles & director_titles:
                actor_shares = {
                    pool: n / (pool_sizes[pool] + casting.PRIOR_TITLES)
                    for pool, n in count_by_pool(actor_titles).items()
                }
                candidates.append(
                    (
                        actor,
                        *max(
                            (
                                director_counts[pool]
                                / len(director_titles)
                                * actor_shares[pool],
                                pool,
                            )
                            for pool in actor_shares
                        ),
                    )
                )
        candidates.sort(key=lambda candidate: (-candidate[1], candidate[0]))
        expected += [
            (director, rank, *candidate)
            for rank, candidate in enumerate(candidates[:10], 1)
        ]
    assert_same_rows(
        collect_sorted_rows(casting.recommend_actors(titles_df, credits_df)), expected
    )
