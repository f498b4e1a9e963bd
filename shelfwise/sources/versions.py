"""Versions of a warehouse: a load writes a new one beside the published one and then publishes it.

Readers keep the version they found, so nothing they read changes under them.
A load that stops halfway leaves only an unpublished folder.  Old versions
stay until the warehouse's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from shelfwise.session import hadoop_path


def new_version(warehouse: str) -> str:
    """A fresh folder for the tables of one load."""
    return f"{warehouse.rstrip('/')}/versions/{uuid.uuid4().hex}"


def _published(spark: SparkSession, warehouse: str) -> list[str]:
    folder, store = hadoop_path(spark, f"{warehouse.rstrip('/')}/published")
    return sorted(entry.getPath().getName() for entry in store.listStatus(folder)) if store.exists(folder) else []


def publish(spark: SparkSession, warehouse: str, version: str) -> None:
    """Makes a version the current one.

    The switch is the creation of one empty file, whose name holds a rising
    number and the version; stores create it at once or not at all.
    """
    published = _published(spark, warehouse)
    number = int(published[-1].split("-")[0]) + 1 if published else 1
    name = f"{number:010d}-{version.rstrip('/').rsplit('/', 1)[-1]}"
    marker, store = hadoop_path(spark, f"{warehouse.rstrip('/')}/published/{name}")
    if not store.createNewFile(marker):
        raise FileExistsError(f"already published: {name}")


def current_version(spark: SparkSession, warehouse: str) -> str | None:
    """The folder of the version published last, or None before the first."""
    published = _published(spark, warehouse)
    return f"{warehouse.rstrip('/')}/versions/{published[-1].split('-')[1]}" if published else None
