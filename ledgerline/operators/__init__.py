"""DataFrame -> DataFrame operators; each takes already-validated inputs."""
