"""Maintain a history of the sites where each sensor has been deployed."""

from pyspark.sql import DataFrame

from hazecast.operators.stays import find_sensor_deployments
from hazecast.sources.tables import export_table


def store_sensor_register(readings: DataFrame, location: str) -> DataFrame:
    """Overwrite the sensor deployments table at ``location`` and return the stored table."""
    return export_table(
        find_sensor_deployments(readings).sortWithinPartitions("sensors_id", "stay"),
        location,
    )
