"""Independent DuckDB SQL reference implementations of the character queries."""

from tidemill.workloads.sql_fragments import (
    cast_decimal,
    select_json_objects,
    select_lines,
    round_quotient,
)

_CHARACTERS = f"""(
SELECT file_name, line_no, j->>'name' AS name, j->>'species' AS species,
    j->>'homeworld' AS homeworld, (j->>'year_born')::DOUBLE AS born,
    {cast_decimal("j->>'height'", 3)} AS height, {cast_decimal("j->>'weight'", 3)} AS weight
FROM {select_json_objects(select_lines("characters"), "line_text")}
QUALIFY 1 =
    row_number() OVER (PARTITION BY name, species, homeworld, born ORDER BY file_name, line_no)
)"""

CHARACTERS_TOP_SPECIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, species)::INT AS place, species,
    count(*) AS character_count
FROM {_CHARACTERS} GROUP BY species QUALIFY place <= 10
"""


def _build_extremes_query(list_name: str, metric: str, direction: str) -> str:
    return f"""
    SELECT '{list_name}' AS list_name,
        row_number() OVER (ORDER BY figure {direction}, file_name, line_no)::INT AS place,
        name AS character_name, figure
    FROM (SELECT *, {metric} AS figure FROM {_CHARACTERS})
    WHERE figure IS NOT NULL QUALIFY place <= 5
    """


_BMI = round_quotient("weight", "height * height", 2)

CHARACTERS_AGE_AND_BMI_EXTREMES = "UNION ALL".join(
    [
        _build_extremes_query("oldest", "born", "ASC"),
        _build_extremes_query("youngest", "born", "DESC"),
        _build_extremes_query("lowest_bmi", _BMI, "ASC"),
        _build_extremes_query("highest_bmi", _BMI, "DESC"),
    ]
)

SPECIES_CLASSIFICATION_REPORT = f"""
WITH kinds AS (
    SELECT DISTINCT j->>'name' AS kind, j->>'classification' AS classification,
        j->>'designation' AS designation, {cast_decimal("j->>'average_height'")} AS average_height
    FROM {select_json_objects(select_lines("species"), "line_text")}
), counts AS (
    SELECT classification, count(*) AS total_character_count, count(line_no) AS matched_characters
    FROM kinds LEFT JOIN {_CHARACTERS} ON kind = species GROUP BY ALL
)
SELECT *, (
    SELECT {round_quotient("sum(average_height)", "count(average_height)", 1)}
    FROM kinds WHERE kinds.classification IS NOT DISTINCT FROM counts.classification
) AS mean_height
FROM counts
"""

ORGANIZATION_MEMBERS = f"""
SELECT j->>'name' AS organization, unnest(
    coalesce(string_split(j->>'leader', ', '), [NULL])
        || coalesce(string_split(j->>'members', ', '), [NULL])
) AS member_name
FROM {select_json_objects(select_lines("organizations"), "line_text")}
WHERE organization IN ('Lantern Circle', 'Cinder Circle')
"""
