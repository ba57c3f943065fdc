"""Jobs that write their results to storage. Study stages exchange data only through a :class:`StudyFolder`."""
