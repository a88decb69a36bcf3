"""Point-in-time recovery of a lost master report from run logs and inventories."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.literals import map_literal
from tamiz.operators.catalog import NORMAL
from tamiz.operators.logs import size_findings
from tamiz.plans.master_report import (
    EXCLUDED_NOTE,
    GENERAL_INVENTORY,
    REPORT_FOLDER,
    SIZE_LISTS,
    UNREADABLE_NOTE,
    write_report,
)
from tamiz.runtime.scratch import materialize
from tamiz.sources import workbooks

log = logging.getLogger(__name__)

RECOVERED_FOLDER = f"{REPORT_FOLDER}_RECUPERADO"


def recover_report(
    log_lines: DataFrame,
    files: DataFrame,
    cutoff: datetime,
    output: str,
    catalog_name: str = NORMAL,
) -> DataFrame:
    """Rebuild the report as of `cutoff` in a separate folder, leaving the current report unchanged.

    Size lists come from `log_lines`. Summaries and type mappings come from workbooks modified
    strictly before `cutoff`; later ones are listed as excluded. Logs contain no constraint data, so
    those parts are omitted. Nothing is written if there are no logs or no eligible workbooks.

    Returns each finding with its report part (`parte`), source file (`origen`) and line number (`linea`).
    """
    inventories = workbooks.filter_inventory_files(files, catalog_name)
    is_before_cutoff = F.col("modified_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    eligible_files = inventories.filter(is_before_cutoff)
    summaries = workbooks.extract_summary_sheets(eligible_files)
    sizes = materialize(size_findings(log_lines))

    if log_lines.isEmpty() or eligible_files.isEmpty():
        log.error(
            "No report recovered: it takes a log and an inventory from before %s.",
            cutoff,
        )
    else:
        notes = {
            UNREADABLE_NOTE: workbooks.find_unreadable(eligible_files),
            EXCLUDED_NOTE: inventories.filter(~is_before_cutoff).select(
                "file_name", "modified_at"
            ),
        }
        folder = f"{output}/{catalog_name}/{RECOVERED_FOLDER}"
        write_report(
            folder,
            summaries,
            workbooks.extract_type_mappings(eligible_files),
            sizes,
            notes=notes,
        )

    log_findings = sizes.select(
        map_literal(SIZE_LISTS)[F.col("nivel")],
        "log_file",
        "line_no",
        "nombre",
        "registros",
    )
    workbook_findings = summaries.select(
        F.lit(GENERAL_INVENTORY), "file_name", F.lit(0), "tabla", "total_filas_oracle"
    )
    return log_findings.union(workbook_findings).toDF(
        "parte", "origen", "linea", "nombre", "registros"
    )
