SELECT * EXCLUDE (broken), array_to_string(broken, ',') AS reasons FROM judged_trips WHERE len(broken) > 0
