from daybatch.cli import main

main()
