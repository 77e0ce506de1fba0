"""Shared pieces of the plain-SQL statements that state what each report returns.

The statements run on DuckDB over the four tables and serve as independent checks of
the DataFrame plans; they use the default run (extract date 2018-04-03, so M = 2018-03
and the month before 2018-02) and the reporting team's managers.
"""

from vitrine.operators.filters import ONLINE_STATUSES, VALID_LINE_STATUSES


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


ONLINE_STATUS_LIST = _quoted(ONLINE_STATUSES)
VALID_LINE_STATUS_LIST = _quoted(VALID_LINE_STATUSES)
REPORT_MANAGER_LIST = "'Inès', 'Zoé', 'Gaël'"

VALID_LINE = f"order_status = 'paid' AND line_status IN ({VALID_LINE_STATUS_LIST})"
ONLINE = f"status IN ({ONLINE_STATUS_LIST})"


def year_of(text: str) -> str:
    return f"CAST(split_part({text}, '-', 1) AS INTEGER)"


def month_of(text: str) -> str:
    return f"CAST(split_part({text}, '-', 2) AS INTEGER)"


def month_index_of(text: str) -> str:
    return f"({year_of(text)} * 12 + {month_of(text)} - 1)"


def month_start_of(text: str) -> str:
    return f"make_date({year_of(text)}, {month_of(text)}, 1)"


def amount_of(text: str) -> str:
    return f"CAST({text} AS DECIMAL(18,2))"


M_INDEX = 2018 * 12 + 3 - 1
P_INDEX = M_INDEX - 1

MANAGED_SHOPS_CTE = f"""managed AS (
    SELECT s.shop_id, s.slug, s.shop_type, s.pro_type, s.commission_rate, s.display_name,
           s.seller_id, s.am_id, m.manager
    FROM shops s JOIN managers m ON s.am_id = m.am_id
    WHERE m.manager IN ({REPORT_MANAGER_LIST})
)"""
