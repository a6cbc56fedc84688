"""Shared report inputs: networks, labels and subjects."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from callweave import defaults
from callweave.operators import call_graph, cohorts, contacts, overlap
from callweave.operators.network import Network
from callweave.sources.tables import Tables


class ReportDates(NamedTuple):
    """The snapshots and dates used by reports; see ``callweave.defaults`` for their definitions."""

    graph_snapshot: str = defaults.GRAPH_SNAPSHOT
    previous_snapshot: str = defaults.PREVIOUS_SNAPSHOT
    latest_snapshot: str = defaults.LATEST_SNAPSHOT
    next_snapshot: str = defaults.NEXT_SNAPSHOT
    label_date: str = defaults.LABEL_DATE
    registered_before: str = defaults.REGISTERED_BEFORE
    cohort_start: str = defaults.COHORT_START
    cohort_end: str = defaults.COHORT_END
    observed_until: str = defaults.OBSERVED_UNTIL


class DatedTables(NamedTuple):
    """A directory or catalog database of raw tables, with report dates that override the defaults."""

    tables: str
    dates: ReportDates


Source = str | DatedTables


class Inputs(Tables):
    """The raw tables and the derived datasets shared by most reports."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        location, self.dates = (
            source if isinstance(source, DatedTables) else (str(source), ReportDates())
        )
        super().__init__(spark, location)

    def job_tables(self) -> list[str]:
        """Return the paths of the relation, accounts and risk list tables, in the order that jobs expect."""
        return [
            self.path(name)
            for name in ("phone_relations", "accounts", "flagged_phones")
        ]

    def latest(self) -> DataFrame:
        """Return the latest snapshot, which is used to score contacts."""
        return self.snapshot(self.dates.latest_snapshot)

    def registered(self) -> DataFrame:
        """Return all phones with an account."""
        return cohorts.registered_phones(self.accounts)

    def established(self) -> DataFrame:
        """Return the phones whose accounts are old enough to count in a review."""
        return cohorts.registered_phones(self.accounts, self.dates.registered_before)

    def listed(self) -> DataFrame:
        """Return all phones on the risk list."""
        return cohorts.flagged_phones(self.flagged)

    def cohort(self) -> DataFrame:
        """Return the accounts created in the cohort month."""
        return cohorts.filter_created_between(
            self.accounts, self.dates.cohort_start, self.dates.cohort_end
        )

    def cohort_subjects(self) -> DataFrame:
        """Return the cohort as subjects for overlap scoring."""
        return cohorts.cohort_subjects(self.cohort(), self.flagged)

    def contact_network(self) -> Network:
        """Build the contact network from the latest snapshot, ignoring call times."""
        return contacts.contact_network(self.latest())

    def first_calls(self) -> DataFrame:
        """Return the latest snapshot's links, timestamped by first call."""
        return contacts.first_calls(self.latest())

    def last_calls(self) -> DataFrame:
        """Return the latest snapshot's links, timestamped by last call."""
        return contacts.last_calls(self.latest())

    def cohort_scoring(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the links, subjects and registered phones used to score the cohort."""
        return self.last_calls(), self.cohort_subjects(), self.registered()

    def registration_scores(self) -> DataFrame:
        """Compute each phone's overlap score as of its first registration, with a ``flagged`` column."""
        subjects = cohorts.all_subjects(self.accounts)
        scores = overlap.compute_own_cutoff_scores(
            self.last_calls(), subjects, self.registered()
        )
        return cohorts.with_flag(scores, self.flagged)

    def call_edges(self, dt: str | None = None) -> DataFrame:
        """Return the directed edges of a snapshot's call graph."""
        return call_graph.call_edges(self.snapshot(dt or self.dates.graph_snapshot))

    def graph(self, dt: str | None = None) -> Network:
        """Build a snapshot's undirected call graph."""
        return Network.build(call_graph.canonical(self.call_edges(dt)))

    def two_way_graph(self) -> Network:
        """Build the call graph with call counts for each direction."""
        return Network.build(call_graph.two_way(self.call_edges()))

    def weighted_graph(self, dt: str | None = None) -> Network:
        """Build a snapshot's call graph, weighted by call count."""
        return Network.build(call_graph.weighted(self.call_edges(dt)))

    def members(self) -> DataFrame:
        """Return the ids of phones registered by the label date."""
        return call_graph.member_ids(self.accounts, self.dates.label_date)

    def labels(self) -> DataFrame:
        """Return the members with their labels."""
        return call_graph.member_labels(
            self.accounts, self.flagged, self.dates.label_date
        )

    def member_graph(self) -> call_graph.CallGraph:
        """Build the subgraph induced by the call graph's members, including any vertices left isolated."""
        return call_graph.CallGraph.from_edges(self.call_edges()).restricted_to(
            self.members()
        )
