"""Graph queries over the mentor hierarchy and database object dependencies."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.course.tables import load
from tablewright.operators.recursion import (
    connected_components,
    find_roots,
    topological_levels,
    transitive_closure,
)


def mentor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's root and depth in the mentor hierarchy."""
    return find_roots(load(spark, data_dir, "learners"), "learner_id", "mentor_id")


MENTOR_CHAINS_SQL = """
WITH RECURSIVE below(learner_id, ending, root_id, steps_up) AS (
    SELECT l.learner_id, if(l.mentor_id IS NULL, 'top', 'broken'), l.learner_id, 0
    FROM learners l ANTI JOIN learners m ON m.learner_id = l.mentor_id
    UNION ALL
    SELECT l.learner_id, ending, root_id, steps_up + 1
    FROM below JOIN learners l ON l.mentor_id = below.learner_id
)
SELECT learner_id, coalesce(ending, 'loop') AS ending, root_id, steps_up
FROM learners LEFT JOIN below USING (learner_id)
"""


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's direct and transitive dependencies.

    Dropping any of these dependencies would cascade to the object.
    """
    return transitive_closure(
        load(spark, data_dir, "object_deps"), "object_id", "needs_id"
    )


DEPENDENCY_CLOSURE_SQL = """
WITH RECURSIVE paths(object_id, needs_id, hops) USING KEY (object_id, needs_id) AS (
    SELECT DISTINCT object_id, needs_id, 1 FROM object_deps WHERE needs_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.object_id, d.needs_id, p.hops + 1
    FROM paths p
    JOIN object_deps d ON d.object_id = p.needs_id
    ANTI JOIN recurring.paths known ON known.object_id = p.object_id AND known.needs_id = d.needs_id
    WHERE d.needs_id IS NOT NULL
)
FROM paths
"""


def restore_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topological levels so that objects can be created in ascending ``level`` order.

    An object's dependencies all have lower levels, so objects on the same level can be created
    in parallel. Objects in a dependency cycle are the exception: they share a level, use their
    lowest id as ``cycle_id`` and must be created together.
    """
    levels = topological_levels(
        load(spark, data_dir, "object_deps"), "object_id", "needs_id"
    )
    return levels.withColumnRenamed("node", "object_id")


RESTORE_ORDER_SQL = f"""
WITH RECURSIVE needs AS ({DEPENDENCY_CLOSURE_SQL}), cycles AS (
    SELECT a.object_id, min(a.needs_id) AS cycle_id
    FROM needs a JOIN needs b ON b.object_id = a.needs_id AND b.needs_id = a.object_id
    GROUP BY ALL
), objects AS (
    SELECT *, coalesce(cycle_id, object_id) AS stop
    FROM (SELECT object_id FROM object_deps UNION SELECT needs_id FROM needs)
    LEFT JOIN cycles USING (object_id)
), steps AS (
    SELECT DISTINCT a.stop, b.stop AS needed
    FROM object_deps d JOIN objects a USING (object_id) JOIN objects b ON b.object_id = d.needs_id
    WHERE a.stop <> b.stop
), depths(stop, depth) AS (
    SELECT stop, 0 FROM objects
    UNION
    SELECT s.stop, depth + 1 FROM depths d JOIN steps s ON s.needed = d.stop
)
SELECT object_id, max(depth) AS level, cycle_id FROM objects JOIN depths USING (stop) GROUP BY ALL
"""


def dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of objects that must be dumped or moved together."""
    components = connected_components(
        load(spark, data_dir, "object_deps"), "object_id", "needs_id"
    )
    return components.withColumnRenamed("node", "object_id")


DEPENDENCY_GROUPS_SQL = """
WITH RECURSIVE links(a, b) AS (
    SELECT object_id, needs_id FROM object_deps UNION SELECT needs_id, object_id FROM object_deps
), labels(object_id, group_id) USING KEY (object_id) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed
    JOIN links ON a = changed.object_id
    JOIN recurring.labels known ON known.object_id = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""
