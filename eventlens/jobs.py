"""Run a job and write its result and its side outputs.

``python -m eventlens.jobs order_to_cash /data/shop /out/orders`` writes all
outputs of the job below ``/out/orders``.  They become valid together, and
``outputs.read`` returns them by name.  Jobs whose counts are revised as events
arrive keep a table of the latest row per key in ``/out/orders/latest`` instead;
running them again on the same input leaves it unchanged.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import (
    ads,
    feed,
    items,
    journeys,
    logins,
    marketing,
    orders,
    payments,
    report,
    store,
    traffic,
    visitors,
    weblog,
)
from eventlens.session import build_session
from eventlens.sources import outputs
from eventlens.sources.keyed import KeyedTable

Plan = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Job:
    """What a job writes.

    ``sides`` are conditions for rows of the result that a side output repeats,
    ``others`` are side outputs with rows of their own.  With ``keys`` the
    result updates a keyed table.
    """

    plan: Plan
    sides: Mapping[str, str] = field(default_factory=dict)
    others: Mapping[str, Plan] = field(default_factory=dict)
    keys: tuple[str, ...] = ()


UNPAID = f"result_state <> '{orders.PAID}'"

JOBS: dict[str, Job] = {
    "hot_items": Job(items.hot_items),
    "hot_items_sql": Job(items.hot_items_sql),
    "next_items": Job(journeys.next_items),
    "page_views": Job(traffic.page_views, keys=("url", "window_end")),
    "unique_visitors": Job(traffic.unique_visitors, keys=("url", "window_end")),
    "visitor_retention": Job(traffic.visitor_retention),
    "site_hourly_report": Job(report.site_hourly_report, keys=("hour",)),
    "watermark_delays": Job(store.watermark_delays),
    "weblog_parse": Job(weblog.weblog_parse, others={"rejects": weblog.weblog_rejects}),
    "hot_pages": Job(weblog.hot_pages, others={"late": weblog.weblog_late_rows}),
    "marketing_by_channel": Job(marketing.marketing_by_channel),
    "marketing_total": Job(marketing.marketing_total),
    "ad_clicks_by_province": Job(ads.ad_clicks_by_province, others={"blacklist": ads.blacklist_warnings}),
    "ad_performance": Job(journeys.ad_performance),
    "login_fail_pairs": Job(logins.login_fail_pairs),
    "login_fail_runs": Job(logins.login_fail_runs),
    "account_takeovers": Job(journeys.account_takeovers),
    "order_pay_timeout": Job(orders.order_pay_timeout, {"exceptions": UNPAID}),
    "order_pay_pattern": Job(orders.order_pay_pattern, {"timeouts": "result_state <> 'payed'"}),
    "order_to_cash": Job(
        journeys.order_to_cash, {"exceptions": UNPAID, "unsettled": "pay_time is not null and not settled"}
    ),
    "tx_match_join": Job(payments.tx_match_join),
    "tx_reconcile": Job(
        payments.tx_reconcile,
        {"unmatched_payments": "status = 'unmatched_pay'", "unmatched_receipts": "status = 'unmatched_receipt'"},
    ),
    "tx_settlement": Job(
        journeys.tx_settlement,
        {"unmatched_payments": "unmatched_pays > 0", "unmatched_receipts": "unmatched_receipts > 0"},
    ),
    "receipt_lag_by_channel": Job(payments.receipt_lag_by_channel),
    "purchase_funnel": Job(journeys.purchase_funnel),
    "install_attribution": Job(journeys.install_attribution),
    "visit_sessions": Job(journeys.visit_sessions),
    "suspicious_users": Job(journeys.suspicious_users),
}

#: Jobs that keep their own tables and take up only what has arrived since their last run.
GROWING: dict[str, Callable[[SparkSession, str, str], DataFrame | dict[str, DataFrame]]] = {
    "unique_visitors_bitmap": visitors.update,
    "running_unique_visitors": visitors.follow,
    "event_store_load": store.load,
    "feed_publish": feed.publish_new,
    "feed_ingest": feed.ingest_new,
}


def run(spark: SparkSession, name: str, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Write the job's outputs below ``out`` and return them, read back."""
    if name in GROWING:
        found = GROWING[name](spark, data_dir, out)
        return found if isinstance(found, dict) else {outputs.RESULT: found}
    job = JOBS[name]
    result = job.plan(spark, data_dir)
    if job.keys:
        table = KeyedTable(spark, f"{out}/latest", result.schema, job.keys)
        return {outputs.RESULT: table.upsert(result)}
    outputs.write(out, result, job.sides, {name: plan(spark, data_dir) for name, plan in job.others.items()})
    return outputs.read(spark, out)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("name", choices=sorted([*JOBS, *GROWING]))
    parser.add_argument("data_dir")
    parser.add_argument("out")
    given = parser.parse_args()
    run(build_session(given.name), given.name, given.data_dir, given.out)
