"""Landing zone jobs that inventory received workbooks and their contents."""
