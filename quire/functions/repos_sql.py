"""The repos decoding rule written in DuckDB SQL, for the cross-check queries.

``DECODED_REPOS`` is a CTE body giving (id, repos) for every project: string
elements of a JSON array in order, [] for anything else.
"""

DECODED_REPOS = """
    SELECT p.id,
           COALESCE((SELECT list(e.value->>'$' ORDER BY e.key::INT)
                       FROM json_each(CASE WHEN json_valid(p.repos) AND json_type(p.repos) = 'ARRAY'
                                           THEN p.repos ELSE '[]' END) e
                      WHERE e.type = 'VARCHAR'), []) AS repos
      FROM project p"""
