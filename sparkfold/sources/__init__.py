"""Sources and sinks: declared-schema readers for the raw tables, text and CSV
files, archived message lines, camera frames, and CSV / JSON writers."""
