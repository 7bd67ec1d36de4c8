"""DuckDB reference SQL for the trading-rule tables."""

from tickvault.functions.sql import SNAPSHOTS, bool_text, dec, int_text
from tickvault.operators.rules import RULE_TAGS, RULES

_PARSE = {"dec": dec, "int": int_text, "bool": bool_text}


def _first(tag: str) -> str:
    return f"list_filter(filters, lambda m: m['filterType'] = '{tag}')[1]"


def rule_sql(name: str) -> str:
    spec = RULES[name]
    cols = ", ".join(f"{_PARSE[kind](f'r[{key!r}]')} AS {col}" for key, col, kind in spec.fields)
    return f"""WITH {SNAPSHOTS}
SELECT symbol, version, {cols}
FROM (SELECT symbol, version, {_first(spec.tag)} AS r FROM snapshots)
WHERE r IS NOT NULL"""


EXPLODE_TRADING_RULES = f"""WITH {SNAPSHOTS}, e AS (
  SELECT symbol, version, unnest(range(len(filters))) AS position, filters FROM snapshots
  WHERE filters IS NOT NULL AND len(filters) > 0
)
SELECT symbol, version, position::INT AS position, filters[position + 1]['filterType'] AS filter_type,
  map_from_entries(list_filter(map_entries(filters[position + 1]), lambda x: x.key <> 'filterType')) AS fields
FROM e"""

RULE_INDEX = f"""WITH {SNAPSHOTS}
SELECT symbol, version,
  {', '.join(
      f"(nullif(list_position(list_transform(filters, lambda m: m['filterType']), '{t}'), 0) - 1)::INT AS {t.lower()}"
      for t in RULE_TAGS)}
FROM snapshots"""

QUERIES = {
    **{f"rule_{name}": rule_sql(name) for name in RULES},
    "explode_trading_rules": EXPLODE_TRADING_RULES,
    "rule_index": RULE_INDEX,
}
