"""Job registry. A job is a public function in these modules whose first parameters are ``spark`` and ``source``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from branchwork.models import anomalies, demotion, forecast, lapse, segments
from branchwork.plans import (
    application,
    delivery,
    intake,
    maintenance,
    rebuild,
    refresh,
    safeguards,
    steps,
)
from branchwork.reports import (
    activity,
    commissions,
    downline,
    estimates,
    groups,
    ledger_audits,
    lineage,
    placement,
    postings,
    tree_audits,
    versions,
)
from branchwork.streaming import ledger, members, sales

_MODULES = (
    *(rebuild, refresh, maintenance, safeguards, intake, delivery, application, steps),
    *(placement, downline, activity, lineage, groups, commissions, estimates),
    *(versions, tree_audits, ledger_audits, postings),
    *(members, ledger, sales),
    *(lapse, forecast, demotion, segments, anomalies),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
