"""The request checks written in DuckDB SQL, for the cross-check queries.

``expand`` replaces the markers BLANK(x), REALDAY(x) and LISTED(f) in a
statement with the SQL for "x is null, empty or white space", "x is a real
date written yyyy-MM-dd" and "field f is listed in set_fields" (LISTED(a.f)
reads a.set_fields).
"""

import re

# White space: ASCII white space, Unicode space separators and the byte-order mark.
BLANK_CLASS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*"


def expand(sql: str) -> str:
    sql = re.sub(r"BLANK\(([^()]+)\)",
                 lambda m: f"({m[1]} IS NULL OR regexp_full_match({m[1]}, '{BLANK_CLASS}'))", sql)
    sql = re.sub(r"REALDAY\(([^()]+)\)",
                 lambda m: (f"COALESCE(regexp_full_match({m[1]}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                            f"AND try_strptime({m[1]}, '%Y-%m-%d') IS NOT NULL, false)"), sql)
    sql = re.sub(r"LISTED\((\w+\.)?(\w+)\)",
                 lambda m: f"COALESCE(list_contains({m[1] or ''}set_fields, '{m[2]}'), false)", sql)
    return sql
