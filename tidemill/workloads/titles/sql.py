"""Independent reference implementations of the title queries in DuckDB SQL."""

from tidemill.workloads.sql_fragments import cast_decimal, round_quotient

TITLES_CATALOG_CLEAN = """
SELECT * REPLACE (
    string_split(genres, ', ') AS genres,
    string_split(available_countries, ', ') AS available_countries
) FROM (
    SELECT DISTINCT ON (title, release_year, catalog_id) *
    FROM (
        SELECT * REPLACE (if(isnan(average_rating), NULL, average_rating) AS average_rating)
        FROM titles
    )
    ORDER BY num_votes DESC, average_rating DESC, title_type, genres, available_countries
) WHERE average_rating IS NOT NULL AND genres IS NOT NULL
"""

_CLEAN_TITLES_SUBQUERY = f"({TITLES_CATALOG_CLEAN})"
_GENRES_SUBQUERY = f"(SELECT *, unnest(genres) AS genre FROM {_CLEAN_TITLES_SUBQUERY})"
_MEAN_RATING = round_quotient(f"sum({cast_decimal('average_rating')})", "count(*)", 2)

TITLES_BY_YEAR_AND_TYPE = f"""
SELECT release_year,
    if(bool_or(title_type = 'movie'), count(title) FILTER (title_type = 'movie'), NULL) AS movie,
    if(bool_or(title_type = 'tv'), count(title) FILTER (title_type = 'tv'), NULL) AS tv
FROM {_CLEAN_TITLES_SUBQUERY} GROUP BY ALL ORDER BY release_year DESC LIMIT 10
"""

TITLES_BY_GENRE_AND_TYPE = f"""
SELECT row_number() OVER (ORDER BY movie + tv DESC, genre)::INT AS place, * FROM (
    SELECT genre, nullif(count(*) FILTER (title_type = 'movie'), 0) AS movie,
        nullif(count(*) FILTER (title_type = 'tv'), 0) AS tv
    FROM {_GENRES_SUBQUERY} GROUP BY ALL
) QUALIFY place <= 15
"""

TITLES_GENRE_RATINGS = f"""
SELECT row_number() OVER (ORDER BY mean_rating DESC, genre)::INT AS place, * FROM (
    SELECT genre, {_MEAN_RATING} AS mean_rating, sum(num_votes)::BIGINT AS total_votes
    FROM {_GENRES_SUBQUERY} GROUP BY ALL
) QUALIFY place <= 10
"""

TITLES_YEARLY_OUTPUT = f"""
SELECT release_year, count(*) AS total_titles, {_MEAN_RATING} AS mean_rating
FROM {_CLEAN_TITLES_SUBQUERY} GROUP BY ALL ORDER BY release_year DESC LIMIT 10
"""

TITLES_YEARLY_GROWTH = f"""
SELECT row_number() OVER (ORDER BY growth DESC, release_year DESC)::INT AS place, * FROM (
    SELECT release_year, count(*) AS title_count,
        lag(count(*)) OVER (ORDER BY release_year NULLS FIRST) AS previous_count,
        title_count - previous_count AS growth
    FROM {_CLEAN_TITLES_SUBQUERY} GROUP BY release_year
) QUALIFY place <= 10
"""

TITLES_HIDDEN_GEMS = f"""
SELECT
    row_number() OVER (ORDER BY average_rating DESC, title, release_year, catalog_id)::INT AS place,
    title, title_type, release_year, catalog_id, average_rating, num_votes
FROM {_CLEAN_TITLES_SUBQUERY} WHERE num_votes > 300 AND num_votes < 10000 QUALIFY place <= 10
"""
