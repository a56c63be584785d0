"""Partitioning helpers."""

from pyspark.sql import DataFrame

#: Session setting: how many partitions landed lines are dealt to before they are parsed.
PARSE_PARTITIONS = "quayside.parse.partitions"


def deal_for_parsing(lines: DataFrame) -> DataFrame:
    """Deal lines to as many partitions as the session asks for; by default they stay as scanned.

    Worth setting only for a small table in few Parquet row groups, which few
    tasks would parse. It shuffles the lines.
    """
    wanted = lines.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return lines.repartition(int(wanted)) if wanted else lines
