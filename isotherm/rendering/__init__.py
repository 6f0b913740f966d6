"""Drawing one chart inside a task. It needs numpy only, so executors need no plotting library."""
