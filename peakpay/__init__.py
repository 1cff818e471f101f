"""Strict loading of salary records and maximum-salary reporting on Apache Spark."""

from peakpay.plans.ingest import load_files, load_strictly, load_with_quarantine
from peakpay.plans.report import (
    finish_report,
    max_salary,
    max_salary_by_employee,
    run_report,
)
from peakpay.schemas import EMPLOYEE_SALARY, SchemaError, declare
from peakpay.session import build_session
from peakpay.sources.parquet import read_parquet, write_parquet
from peakpay.sources.text import read_lines, read_numbered_lines, write_delimited

__all__ = [
    "EMPLOYEE_SALARY",
    "SchemaError",
    "build_session",
    "declare",
    "finish_report",
    "load_files",
    "load_strictly",
    "load_with_quarantine",
    "max_salary",
    "max_salary_by_employee",
    "read_lines",
    "read_numbered_lines",
    "read_parquet",
    "run_report",
    "write_delimited",
    "write_parquet",
]
