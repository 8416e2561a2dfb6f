"""Table sinks: atomic loads with quarantine support, snapshots and downloadable exports."""
