"""Tests for the movie jobs on raw delimited files."""

import json

import pytest

from tallyloom.plans.movies import queries
from tests.support import report, rows, write_table

# Synthetic data; some lines are intentionally truncated or malformed.
FILES = {
    "movies.dat": '1::Été "1" (1995)::Romance|Drama\n2::::\n3::Cut short\n\nx::No id::Drama\n',
    "users.dat": "1::F::18::4::01234\n2::M::25::12\n3::M::old::1::0\n",
    "ratings.dat": "1::1::5::100\n1::1::5::100\n2::1::2::101\n1::9::4::102\n2::2::NaN::103\n2::2\n",
}


@pytest.fixture
def files_dir(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_text(content, encoding="ISO-8859-1")
    return tmp_path.as_uri()


def test_search_sort_options_and_movie_detail_lookup(spark, tmp_path):
    write_table(tmp_path, "movies", [(1, "Often", "Drama"), (2, "Loved", None)])
    root = write_table(
        tmp_path, "movie_ratings", [(1, 1, 3.0), (2, 1, 4.0), (1, 2, 5.0)]
    )
    search_params = {"text": "", "genre": "", "min_count": 0, "page": 2, "page_size": 1}
    for sort_by, expected in [
        ("n", (2, "Loved", 1, 5.0)),
        ("avg_rating", (1, "Often", 2, 3.5)),
    ]:
        page_df = queries.movie_catalog_search(
            spark, root, sort_by=sort_by, **search_params
        )
        assert rows(page_df) == [(2, *expected, 2, 2)]
    details_df = queries.movie_detail(spark, root, movie_ids=[1, 1, 3])
    assert rows(details_df) == [(1, "Often", ("Drama",), 3.5, 2)]
