"""The relational model: nine tables from staging, by insert-only loads or refreshed.

``ModelBuild`` derives each table lazily from staging, the branch table and
the tables as an earlier load left them; a table is computed only when asked
for, once. ``load_model`` runs the whole chain against a ``ModelStore`` and
appends each table's new rows in dependency order, re-reading the stored
table before the next step. Every step only adds rows whose unique key is
absent, so a repeated load adds nothing and a load that stopped half-way can
simply be run again. ``refresh_model`` runs the same chain but also updates the
rows that are there, and replaces each table as a whole.
"""

from __future__ import annotations

import re
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from payledger.operators import dimensions as dims
from payledger.operators import facts, history, people
from payledger.operators.keys import Inserted, Merge, insert_if_absent, max_id, update_by_key, with_sequential_ids
from payledger.sources.tables import (
    MODEL_ORDER,
    MODEL_SCHEMAS,
    conform_to,
    empty_table,
)
from payledger.sources.writes import add_write, finished_writes


class ModelBuild:
    """Lazily derived model tables for one load.

    ``existing`` maps table names to their rows before this load; missing
    names start empty. Each ``*_load`` attribute is an ``Inserted`` with the
    full table and the rows this load adds.
    """

    def __init__(
        self,
        staging: DataFrame,
        branch: DataFrame,
        existing: dict[str, DataFrame] | None = None,
        store: "ModelStore | None" = None,
    ):
        self.spark = staging.sparkSession
        self.staging = staging
        self.branch = branch
        self.existing = dict(existing or {})
        self.store = store

    def _before(self, name: str) -> DataFrame:
        if name in self.existing:
            return conform_to(self.existing[name], MODEL_SCHEMAS[name])
        return empty_table(self.spark, MODEL_SCHEMAS[name])

    def _merge(self, name: str) -> Merge:
        """How candidates get into the table."""
        return insert_if_absent

    def _finish(self, name: str, inserted: Inserted) -> DataFrame:
        """Full table after this load; appended to the store when there is one."""
        if self.store is None:
            return inserted.table
        self.store.append(name, inserted.new_rows)
        return self.store.read(name)

    @cached_property
    def summary(self) -> DataFrame:
        """Staging's organisation summary, numbered and written once for all dimensions."""
        return with_sequential_ids(dims.org_summary(self.staging), dims.ORG_TEXTS, id_col="org")

    @cached_property
    def division(self) -> DataFrame:
        return self._finish("division", dims.new_divisions(self.summary, self._before("division"), self._merge("division")))

    @cached_property
    def type_employee(self) -> DataFrame:
        return self._finish(
            "type_employee", dims.new_types(self.staging, self._before("type_employee"), self._merge("type_employee"))
        )

    @cached_property
    def department(self) -> DataFrame:
        return self._finish(
            "department",
            dims.new_departments(
                self.summary, self.branch, self.division, self._before("department"), self._merge("department")
            ),
        )

    @cached_property
    def position(self) -> DataFrame:
        return self._finish("position", dims.new_positions(self.summary, self._before("position"), self._merge("position")))

    @cached_property
    def department_position(self) -> DataFrame:
        return self._finish(
            "department_position",
            dims.new_department_positions(
                self.summary,
                self.branch,
                self.division,
                self.department,
                self.position,
                self._before("department_position"), self._merge("department_position"),
            ),
        )

    @cached_property
    def lookup(self) -> DataFrame:
        return dims.org_lookup(
            self.branch, self.division, self.department, self.position, self.department_position
        )

    @cached_property
    def rows_by_name(self) -> DataFrame:
        """Staging stored by full name, which all tables about employees read."""
        return people.rows_by_name(self.staging, dims.org_posts(self.summary, self.lookup))

    @cached_property
    def employee(self) -> DataFrame:
        return self._finish(
            "employee",
            people.insert_employees(
                self.rows_by_name, self.type_employee, self._before("employee"), self._merge("employee")
            ),
        )

    @cached_property
    def monthly_posts(self) -> DataFrame:
        return history.employee_monthly_posts(self.rows_by_name, self.employee)

    @cached_property
    def employee_position_history(self) -> DataFrame:
        return self._finish(
            "employee_position_history",
            history.insert_spells(self.monthly_posts, self._before("employee_position_history"), self._merge("employee_position_history")),
        )

    @cached_property
    def payroll(self) -> DataFrame:
        return self._finish("payroll", dims.new_payrolls(self.staging, self._before("payroll"), self._merge("payroll")))

    @cached_property
    def payroll_detail(self) -> DataFrame:
        return self._finish(
            "payroll_detail",
            facts.insert_payroll_detail(
                self.rows_by_name,
                self.payroll,
                self.employee,
                self.employee_position_history,
                self._before("payroll_detail"), self._merge("payroll_detail"),
            ),
        )

    def tables(self) -> dict[str, DataFrame]:
        """All nine tables, computed in dependency order."""
        return {name: getattr(self, name) for name in MODEL_ORDER}


class ModelRefresh(ModelBuild):
    """Model tables brought up to date with staging; ids stay.

    Employees, spells and pay rows that no longer follow from staging go; rows of the
    other tables stay.
    """

    DERIVED = ("employee", "employee_position_history", "payroll_detail")

    def _merge(self, name: str) -> Merge:
        return partial(update_by_key, last_id=self.store.last_id(name), drop_missing=name in self.DERIVED)

    def _finish(self, name: str, inserted: Inserted) -> DataFrame:
        self.store.replace(name, inserted.table)
        return self.store.read(name)


class ModelStore:
    """The nine model tables as Parquet folders under one root.

    A table is the sum of its finished writes, so a stopped load leaves no rows.
    Replacing a table starts a new generation of it, in a folder of its own; the
    newest one with a finished write counts.

    ``seed`` maps table names to rows that a table starts with when its
    folder does not exist yet (dimension rows of an earlier system).
    """

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = dict(seed or {})

    def _generations(self, name: str) -> list[int]:
        """Numbers of the table's finished generations, the first of which is 0."""
        later = finished_writes(self.spark, f"{self.root}/{name}/generation=*")
        return sorted({int(re.search(r"/generation=(\d+)/", p)[1]) for p in later} | {0})

    def path(self, name: str, generation: int | None = None) -> str:
        """Folder of a generation's writes, by default the newest's."""
        number = self._generations(name)[-1] if generation is None else generation
        return f"{self.root}/{name}/generation={number}" if number else f"{self.root}/{name}"

    def last_id(self, name: str) -> int:
        """Largest id that the table has had in any generation; reads ids alone."""
        if "id" not in MODEL_SCHEMAS[name].names:
            return 0
        paths = [w for g in self._generations(name) for w in finished_writes(self.spark, self.path(name, g))]
        return max_id(self.spark.read.schema(MODEL_SCHEMAS[name]).parquet(*paths) if paths else self.read(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole table. Older generations stay as they are."""
        add_write(conform_to(rows, MODEL_SCHEMAS[name]), self.path(name, self._generations(name)[-1] + 1))

    def read(self, name: str) -> DataFrame:
        if writes := finished_writes(self.spark, self.path(name)):
            return self.spark.read.schema(MODEL_SCHEMAS[name]).parquet(*writes)
        if name in self.seed:
            return conform_to(self.seed[name], MODEL_SCHEMAS[name])
        return empty_table(self.spark, MODEL_SCHEMAS[name])

    def append(self, name: str, rows: DataFrame) -> None:
        """Start the table with its seed if needed, then add ``rows``."""
        if name in self.seed and not finished_writes(self.spark, self.path(name)):
            add_write(self.read(name), self.path(name))
        add_write(conform_to(rows, MODEL_SCHEMAS[name]), self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MODEL_ORDER}


def load_model(
    staging: DataFrame, branch: DataFrame, store: ModelStore
) -> dict[str, DataFrame]:
    """Load staging into the store's nine tables in dependency order.

    Returns the stored tables after the load.
    """
    existing = {name: store.read(name) for name in MODEL_ORDER}
    ModelBuild(staging, branch, existing, store=store).tables()
    return store.tables()


def refresh_model(staging: DataFrame, branch: DataFrame, store: ModelStore) -> dict[str, DataFrame]:
    """Bring the store's nine tables up to date with staging, in dependency order.

    A refresh that stopped can be run again, and another one changes nothing. Returns
    the stored tables.
    """
    existing = {name: store.read(name) for name in MODEL_ORDER}
    ModelRefresh(staging, branch, existing, store=store).tables()
    return store.tables()
