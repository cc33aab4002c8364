"""DataFrame -> DataFrame operators over position reports and serving rows."""
