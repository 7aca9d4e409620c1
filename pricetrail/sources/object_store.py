"""Settings that point ``s3a://`` locations at an S3-compatible object store."""

import os
from collections.abc import Mapping


def object_store_settings(
    environment: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Build Spark settings from the standard AWS environment variables. Return an empty dict if none is set.

    ``AWS_ENDPOINT_URL`` points to a self-hosted store and enables path-style access, as such stores rarely have a DNS
    name per bucket. The ``hadoop-aws`` jar that matches Spark's Hadoop version must be on the classpath.
    """
    env_vars = {
        "endpoint": "AWS_ENDPOINT_URL",
        "endpoint.region": "AWS_REGION",
        "access.key": "AWS_ACCESS_KEY_ID",
        "secret.key": "AWS_SECRET_ACCESS_KEY",
        "session.token": "AWS_SESSION_TOKEN",
    }
    settings = {
        name: environment[env_var]
        for name, env_var in env_vars.items()
        if environment.get(env_var)
    }
    if ("access.key" in settings) != ("secret.key" in settings):
        raise ValueError(
            "set both AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY, or neither"
        )
    if "endpoint" in settings:
        settings["path.style.access"] = "true"
        settings["connection.ssl.enabled"] = (
            "false" if settings["endpoint"].startswith("http://") else "true"
        )
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in settings.items()}
