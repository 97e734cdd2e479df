"""Render a stored report as a self-contained HTML page.

Each section is a single row, a short ranking or one row per calendar period, so it is safe to collect to the driver.
"""

from html import escape

from pyspark.sql import DataFrame

from prizeledger.sources.versions import Version

_SECTION_TITLES = {
    "dataset_overview": "Overview",
    "payout_concentration": "Share of the highest-paid handles",
    "yearly_trend": "By year",
    "monthly_trend": "By month",
    "top_handles_all_time": "Highest-paid handles",
    "top_sponsors": "Sponsors that paid most",
    "top_earner_spans": "Careers of the highest-paid handles",
    "severity_distribution": "Awards by severity",
}

# Raw amount columns omitted from the page, which displays their compact labels instead.
_MONEY_LABEL_COLUMNS = ("payout_usd", "total_payout_usd")

_STYLE = "body {font-family: sans-serif} th, td {padding: 0.2em 1em; text-align: right; border-bottom: thin solid}"


def render_report_page(report: Version) -> str:
    """Render all sections of a stored report as HTML."""
    generated_at = dict(report.read("report_meta").collect())["generated_at_utc"]
    return "\n".join(
        [
            f'<!doctype html><meta charset="utf-8"><title>Contest awards</title><style>{_STYLE}</style>',
            f"<h1>Contest awards</h1><p>As of {generated_at}</p>",
            *[
                f"<h2>{title}</h2>\n{_render_table(report.read(section))}"
                for section, title in _SECTION_TITLES.items()
            ],
        ]
    )


def _render_table(section_df: DataFrame) -> str:
    """Render a section as an HTML table, sorted by its first column, which holds the row position."""
    display_df = section_df.drop(*_MONEY_LABEL_COLUMNS)
    header = "".join(
        f"<th>{name.replace('_', ' ')}</th>" for name in display_df.columns
    )
    body_rows = [
        "".join(f"<td>{_escape_value(value)}</td>" for value in row)
        for row in sorted(display_df.collect())
    ]
    return "\n".join(
        [
            "<table>",
            *[f"<tr>{cells}</tr>" for cells in (header, *body_rows)],
            "</table>",
        ]
    )


def _escape_value(value: object) -> str:
    if isinstance(value, float):
        return f"{value:.2f}"
    return "" if value is None else escape(str(value))
