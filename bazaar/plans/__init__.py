"""Plans that wire operators into runnable jobs."""
