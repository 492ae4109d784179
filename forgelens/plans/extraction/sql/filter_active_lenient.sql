SELECT * FROM raw_repos WHERE archived IS NOT TRUE AND disabled IS NOT TRUE
