"""Registry of all plans, keyed by name."""

import inspect

from millrace.plans import (
    audits,
    employees,
    estimates,
    loading,
    log_reports,
    monitors,
    payloads,
    publishing,
    recovery,
    windows,
)

_MODULES = (
    loading,
    publishing,
    payloads,
    windows,
    recovery,
    employees,
    audits,
    log_reports,
    monitors,
    estimates,
)

PLANS = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
