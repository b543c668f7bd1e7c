"""Supplier quality inspection jobs for Apache Spark."""

from lotwatch.plans.audit import audit_lists, read_audit, run_audit
from lotwatch.plans.load import LoadInputs, plan_load, run_load
from lotwatch.settings import AuditSettings, LoadSettings, ReportRules

__all__ = [
    "AuditSettings",
    "LoadInputs",
    "LoadSettings",
    "ReportRules",
    "audit_lists",
    "plan_load",
    "read_audit",
    "run_audit",
    "run_load",
]
